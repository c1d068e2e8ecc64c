-- Three averages of a component's unit cost.
WITH over_months AS (
    SELECT product_id, count(*)::INT AS month_count, avg(unit_cost) AS forecast_unit_cost
    FROM {{monthly_demand_and_cost}}
    WHERE demand_year IS NOT NULL
    GROUP BY ALL
), over_pairs AS (
    SELECT product_id, avg(est_unit_cost) AS plain_unit_cost,
           sum(required_qty::DOUBLE * est_unit_cost) FILTER (required_qty > 0)
               / sum(required_qty) FILTER (required_qty > 0 AND est_unit_cost IS NOT NULL) AS weighted_unit_cost
    FROM {{product_pairs}}
    WHERE create_date IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM over_months JOIN over_pairs USING (product_id)
