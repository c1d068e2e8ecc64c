-- Runs more than three interquartile ranges outside the quartiles of their kind.
SELECT test_id, program, test_area, test_result, duration_seconds,
       quantile_cont(duration_seconds, 0.25) OVER kind AS lower_quartile,
       quantile_cont(duration_seconds, 0.75) OVER kind AS upper_quartile
FROM {{typed_runs}}
WINDOW kind AS (PARTITION BY program, test_area, test_result)
QUALIFY greatest(lower_quartile - duration_seconds, duration_seconds - upper_quartile)
    > 3 * (upper_quartile - lower_quartile)
