-- Duration and start periods of every run.
SELECT test_id, program, test_area, test_result, duration_seconds / 60 AS duration_minutes,
       year(start_time)::INT AS test_year, month(start_time)::INT AS test_month,
       quarter(start_time)::INT AS test_quarter
FROM {{typed_runs}}
