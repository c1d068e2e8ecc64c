-- Failures per program in every seven-day window that holds a run.
SELECT program, start_time::DATE - days_back::INT AS window_start, count(*) AS run_count,
       count(*) FILTER (lower(trim(test_result, ' ')) = 'fail') AS fail_count, fail_count / run_count AS fail_rate
FROM (SELECT *, unnest(range(7)) AS days_back FROM {{typed_runs}} WHERE start_time IS NOT NULL)
GROUP BY program, window_start
