-- Each Sunday of a series with the latest observation on or before it.
WITH observed AS (
    SELECT part_num, revision_num, mtl_part_num, req_due_date AS observed_date,
           sum(total_remaining_qty::DECIMAL(28, 4))::DOUBLE AS remaining_qty
    FROM {{demand_history_export}}
    WHERE part_num <> '' AND revision_num <> '' AND mtl_part_num <> ''
      AND req_due_date IS NOT NULL AND total_remaining_qty IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT part_num, revision_num, mtl_part_num,
           unnest(generate_series(min(observed_date), max(observed_date), INTERVAL 1 DAY))::DATE AS week_date
    FROM observed
    GROUP BY part_num, revision_num, mtl_part_num
)
SELECT c.*, observed_date, remaining_qty
FROM calendar c
ASOF JOIN observed o ON o.part_num = c.part_num AND o.revision_num = c.revision_num
    AND o.mtl_part_num = c.mtl_part_num AND week_date >= observed_date
WHERE isodow(week_date) = 7
