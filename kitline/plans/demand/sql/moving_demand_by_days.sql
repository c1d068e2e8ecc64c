-- Outstanding demand per component and need date, over the last 7 and 30 days.
WITH daily AS (
    SELECT mtl_part_num, need_date, sum(outstanding) AS quantity FROM {{outstanding_lines}} GROUP BY ALL
)
SELECT mtl_part_num, today.need_date, today.quantity::DOUBLE AS outstanding_qty,
       sum(earlier.quantity) FILTER (today.need_date - earlier.need_date < 7) / 7 AS daily_avg_7_days,
       sum(earlier.quantity)::DOUBLE AS sum_30_days
FROM daily today JOIN daily earlier USING (mtl_part_num)
WHERE today.need_date - earlier.need_date BETWEEN 0 AND 29
GROUP BY ALL
