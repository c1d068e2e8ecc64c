-- Monthly demand per company, with the spellings of a part number merged.
SELECT company, lower(rtrim(mtl_part_num, ' ')) AS product_id,
       date_trunc('month', create_date)::DATE AS month_start, sum(prod_qty)::DOUBLE AS demand,
       sum(required_qty)::DOUBLE AS material_qty, count(DISTINCT job_num) AS job_count
FROM {{manufacturing_lines}}
WHERE prod_qty > 0 AND create_date IS NOT NULL AND length(product_id) > 5
GROUP BY ALL
