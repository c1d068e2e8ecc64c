-- The codes of the three category columns of the test runs.
WITH labels AS (
    SELECT unnest(['program', 'test_area', 'test_result']) AS column_name,
           unnest([program, test_area, test_result]) AS label
    FROM test_runs
)
SELECT column_name, (row_number() OVER in_order - 1)::INT AS label_code, label, count(*) AS row_count
FROM labels
GROUP BY column_name, label
WINDOW in_order AS (PARTITION BY column_name ORDER BY label NULLS LAST)
