-- The spread of due dates per made part, revision and component.
SELECT part_num, revision_num, mtl_part_num, min(req_due_date) AS first_due_date,
       max(req_due_date) AS last_due_date, (max(req_due_date) - min(req_due_date))::INT AS span_days,
       count(DISTINCT req_due_date) AS due_date_count
FROM {{outstanding_lines}}
GROUP BY ALL
