WITH places AS (
    SELECT doc_id, unnest(range(len(words))) AS start,
           unnest(words) AS one, unnest(words[2:]) AS two, unnest(words[3:]) AS three
    FROM {{document_words}}),
found AS (
    SELECT doc_id, start,
           CASE WHEN one = 'cc' AND two = 'by' THEN 'cc-by'
                WHEN one = 'general' AND two = 'public' AND three = 'license' THEN 'gpl'
                WHEN one = 'all' AND two = 'rights' AND three = 'reserved' THEN 'reserved' END AS label
    FROM places WHERE label IS NOT NULL)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base, min(start) AS first_word, max(start) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM {{document_words}} LEFT JOIN found USING (doc_id)
GROUP BY ALL
