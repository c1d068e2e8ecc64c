-- Mean lead time cut toward zero, with open jobs counted up to 2018-07-01.
SELECT product_id, job_status, year(create_date)::INT AS demand_year, month(create_date)::INT AS demand_month,
       count(*) AS pair_count, sum(prod_qty)::DOUBLE AS total_demand,
       trunc(avg(coalesce(job_completion_date, DATE '2018-07-01') - create_date))::INT AS avg_lead_time
FROM {{product_pairs}}
GROUP BY ALL
