-- Gap-free monthly demand with its trailing mean and the change on the year before.
WITH months AS {{monthly_demand}}, calendar AS (
    SELECT product_id,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM months
    GROUP BY product_id
), filled AS (
    SELECT product_id, month_start, coalesce(demand, 0) AS demand
    FROM calendar LEFT JOIN months USING (product_id, month_start)
)
SELECT *, avg(demand) OVER (by_month ROWS 11 PRECEDING) AS trailing_mean,
       lag(demand, 12) OVER by_month AS prior_year_demand,
       (demand - prior_year_demand) / nullif(prior_year_demand, 0) AS year_change
FROM filled
WINDOW by_month AS (PARTITION BY product_id ORDER BY month_start)
