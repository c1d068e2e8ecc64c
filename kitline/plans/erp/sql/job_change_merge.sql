-- The jobs as their latest changes leave them.
WITH versions AS (
    FROM job_head UNION ALL BY NAME SELECT * EXCLUDE (changed_at, received_at) FROM job_changes
)
SELECT * EXCLUDE (change_type) RENAME (change_id AS last_change_id)
FROM versions
QUALIFY row_number() OVER (PARTITION BY company, job_num ORDER BY change_id DESC NULLS LAST) = 1
    AND change_type IS DISTINCT FROM 'D'
