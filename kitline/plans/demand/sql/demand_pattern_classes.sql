-- The demand pattern of each product with ten months of demand or more.
SELECT product_id, count(*)::INT AS month_count,
       (date_diff('month', min(month_start), max(month_start)) + 1) / count(*) AS mean_interval,
       var_pop(demand) / avg(demand) ** 2 AS squared_variation,
       CASE WHEN mean_interval < 1.32 THEN if(squared_variation < 0.49, 'smooth', 'erratic')
            ELSE if(squared_variation < 0.49, 'intermittent', 'lumpy') END AS demand_pattern
FROM {{monthly_demand}}
GROUP BY product_id
HAVING count(*) >= 10
