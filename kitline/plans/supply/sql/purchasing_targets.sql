-- Uncovered demand, priced, per component and month.
SELECT company, mtl_part_num, date_trunc('month', need_date)::DATE AS need_month, count(*) AS line_count,
       sum(short)::DOUBLE AS order_qty, sum(short * est_unit_cost)::DOUBLE AS target_cost,
       coalesce(sum(short) FILTER (est_unit_cost IS NULL), 0)::DOUBLE AS unpriced_qty
FROM {{netted_lines}}
WHERE short > 0
GROUP BY ALL
