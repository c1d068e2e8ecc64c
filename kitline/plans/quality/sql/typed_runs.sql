-- Test runs with parsed times and their duration.
WITH parsed AS (
    SELECT * EXCLUDE (start_time, end_time), try_strptime(
        regexp_extract(COLUMNS('_time$'), '(?i)^\d\d?/\d\d?/\d{4} (0?[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M$'),
        '%m/%d/%Y %I:%M:%S %p')
    FROM test_runs
)
SELECT *, date_diff('second', start_time, end_time) AS duration_seconds FROM parsed
