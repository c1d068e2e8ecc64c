-- Count, mean and total of durations per year, quarter and month.
WITH periods AS (
    SELECT *, unnest(['year', 'quarter', 'month']) AS grain, unnest([0, test_quarter, test_month]) AS period_no
    FROM {{duration_features}}
    WHERE test_year IS NOT NULL
)
SELECT grain, test_year, period_no, count(duration_minutes) AS total_tests,
       avg(duration_minutes) AS avg_duration_minutes, coalesce(sum(duration_minutes), 0) AS total_duration_minutes
FROM periods
GROUP BY ALL
