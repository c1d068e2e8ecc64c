WITH items AS (
    SELECT item_id::VARCHAR AS item_id,
           regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
           least(len(words), 10) AS width
    FROM benchmark),
patterns AS (
    SELECT item_id, width,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM items WHERE len(words) > 0),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM {{document_words}}, (SELECT DISTINCT width FROM patterns)),
hits AS (SELECT doc_id, item_id, unnest(range(start, start + width)) AS place FROM windows JOIN patterns USING (phrase))
SELECT doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM {{document_words}} LEFT JOIN hits USING (doc_id)
GROUP BY ALL
