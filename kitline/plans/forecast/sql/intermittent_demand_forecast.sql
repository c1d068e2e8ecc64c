-- Croston's method with weight 0.1, written as weighted sums.
WITH weighted AS (
    SELECT *, coalesce(date_diff('month', lag(month_start) OVER by_month, month_start), 1) AS gap,
           if(row_number() OVER by_month = 1, 1, 0.1)
               * 0.9 ** (count(*) OVER (PARTITION BY product_id) - row_number() OVER by_month) AS weight
    FROM {{monthly_demand}}
    WINDOW by_month AS (PARTITION BY product_id ORDER BY month_start)
)
SELECT product_id, count(*)::INT AS month_count, sum(weight * demand) AS demand_size,
       sum(weight * gap) AS demand_interval, demand_size / demand_interval AS monthly_rate
FROM weighted
GROUP BY product_id
