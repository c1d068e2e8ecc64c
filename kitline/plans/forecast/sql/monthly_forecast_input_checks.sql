-- The three guards on monthly demand.
WITH months AS {{monthly_demand_and_cost}}
SELECT 'not_empty' AS check_name, count(*) AS rows_checked, 0 AS rows_failing, count(*) > 0 AS passed FROM months
UNION ALL SELECT 'demand_present', count(*), count(*) - count(demand), count(demand) > 0 FROM months
UNION ALL SELECT 'dates_valid', count(*), count(*) - count(demand_year), count(*) = count(demand_year) FROM months
