-- Demand and the mean of the per-status mean costs, per product and month.
WITH statuses AS (
    SELECT product_id, date_trunc('month', create_date) AS created, job_status,
           sum(prod_qty) AS quantity, avg(est_unit_cost) AS cost
    FROM {{product_pairs}}
    GROUP BY ALL
)
SELECT product_id, year(created)::INT AS demand_year, month(created)::INT AS demand_month,
       sum(quantity)::DOUBLE AS demand, avg(cost) AS unit_cost
FROM statuses
GROUP BY ALL
