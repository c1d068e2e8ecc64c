-- Whether, and for which dates, each series is forecast.
WITH dates AS (
    SELECT part_num, revision_num, mtl_part_num, if(total_remaining_qty IS NULL, NULL, req_due_date) AS usable
    FROM {{demand_history_export}}
), series AS (
    SELECT part_num, revision_num, mtl_part_num, count(DISTINCT usable) AS date_count,
           list_filter(generate_series(min(usable), max(usable), INTERVAL 1 DAY), lambda d: isodow(d) = 7) AS sundays
    FROM dates
    GROUP BY part_num, revision_num, mtl_part_num
)
SELECT * EXCLUDE (sundays), coalesce(len(sundays), 0) AS week_count,
       CASE WHEN part_num <> '' AND revision_num <> '' AND mtl_part_num <> ''
            THEN if(week_count < 10, 'too_short', 'ok') ELSE 'missing_key' END AS status,
       if(status = 'ok', sundays[-1]::DATE + 7, NULL) AS first_forecast_date,
       if(status = 'ok', sundays[-1]::DATE + 84, NULL) AS last_forecast_date
FROM series
