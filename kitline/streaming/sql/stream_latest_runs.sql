-- The latest version of each run that has a readable start.
SELECT test_id, program, test_area, test_result, start_time, end_time, logged_at
FROM {{typed_runs}}
WHERE start_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY test_id
    ORDER BY logged_at DESC, test_result DESC, program DESC, test_area DESC, start_time DESC, end_time DESC) = 1
