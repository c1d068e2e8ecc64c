-- Runs of a station that lie at most 30 minutes apart.
WITH marked AS (
    SELECT *, start_time > INTERVAL 30 MINUTE + max(end_time) OVER (
        PARTITION BY station ORDER BY start_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS opens
    FROM {{typed_runs}}
    WHERE station IS NOT NULL AND end_time >= start_time
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY station ORDER BY start_time) AS session_no FROM marked
)
SELECT station, min(start_time) AS session_start, max(end_time) AS session_end, count(*) AS run_count,
       sum(duration_seconds) / 60 AS test_minutes
FROM numbered
GROUP BY station, session_no
