-- The exact quantity to order per component.
SELECT company, mtl_part_num, sum(short) AS quantity FROM {{netted_lines}} WHERE short > 0 GROUP BY ALL
