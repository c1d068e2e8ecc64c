-- Runs, minutes and the most runs at once per area and day.
WITH runs AS (
    SELECT DISTINCT test_id, test_area, start_time, end_time
    FROM {{typed_runs}}
    WHERE test_area IS NOT NULL AND end_time > start_time
), pieces AS (
    SELECT test_area, midnight, greatest(start_time, midnight) AS begins,
           least(end_time, midnight + INTERVAL 1 DAY) AS ends
    FROM (SELECT *, unnest(range(date_trunc('day', start_time), end_time, INTERVAL 1 DAY)) AS midnight FROM runs)
)
SELECT test_area, midnight::DATE AS load_date, count(*) AS run_count,
       sum(date_diff('second', begins, ends)) / 60 AS test_minutes,
       max((SELECT count(*) FROM pieces
            WHERE test_area = p.test_area AND midnight = p.midnight AND begins <= p.begins AND ends > p.begins
       )) AS peak_runs
FROM pieces p
GROUP BY test_area, midnight
