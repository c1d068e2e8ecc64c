-- The monthly duration distribution per test area.
SELECT test_area, test_year, test_month, count(duration_minutes) AS total_tests,
       avg(duration_minutes) AS avg_duration_minutes, coalesce(sum(duration_minutes), 0) AS total_duration_minutes
FROM {{duration_features}}
WHERE test_year IS NOT NULL
GROUP BY ALL
