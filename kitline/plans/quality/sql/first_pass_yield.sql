-- Yield of first and last attempts, and the time spent on retests.
WITH attempts AS (
    SELECT program, test_area, coalesce(bool_or(lower(trim(test_result, ' ')) = 'pass'), false) AS passed,
           date_diff('second', min(start_time), max(end_time)) AS duration,
           row_number() OVER (unit ORDER BY min(start_time), test_id) AS attempt, count(*) OVER unit AS attempts
    FROM {{typed_runs}}
    WHERE unit_serial IS NOT NULL AND start_time IS NOT NULL
    GROUP BY program, test_area, unit_serial, test_id
    WINDOW unit AS (PARTITION BY program, test_area, unit_serial)
)
SELECT program, test_area, count(*) FILTER (attempt = 1) AS unit_count,
       avg(passed::INT) FILTER (attempt = 1) AS first_pass_yield,
       avg(passed::INT) FILTER (attempt = attempts) AS final_yield, count(*) FILTER (attempt > 1) AS retest_count,
       coalesce(sum(duration) FILTER (attempt > 1 AND duration > 0), 0) / 60 AS retest_minutes
FROM attempts
GROUP BY ALL
