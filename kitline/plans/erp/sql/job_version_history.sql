-- Every version of each job with its period of validity.
WITH events AS (
    SELECT *, CASE WHEN change_type IS DISTINCT FROM 'D' THEN struct_pack(
                  part_num, revision_num, job_type, job_closed, job_released, job_held, prod_qty, qty_completed,
                  create_date, req_due_date, job_completion_date) END AS state
    FROM (FROM job_head UNION ALL BY NAME SELECT DISTINCT * FROM job_changes)
), turns AS (
    FROM events
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY company, job_num ORDER BY change_id NULLS FIRST)
)
SELECT company, job_num, (count(state) OVER in_order)::INT AS version_no, changed_at AS valid_from,
       lead(changed_at) OVER in_order AS valid_to, part_num, job_closed, job_held, prod_qty, qty_completed,
       req_due_date
FROM turns
WINDOW in_order AS (PARTITION BY company, job_num ORDER BY change_id NULLS FIRST)
QUALIFY state IS NOT NULL
