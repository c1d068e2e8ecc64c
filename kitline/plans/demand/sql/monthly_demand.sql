-- Demand per product and month that has any.
SELECT product_id, date_trunc('month', create_date)::DATE AS month_start, sum(prod_qty)::DOUBLE AS demand
FROM {{product_pairs}}
WHERE create_date IS NOT NULL
GROUP BY ALL
