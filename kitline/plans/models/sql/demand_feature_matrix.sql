-- All pairs as numbers.
WITH pairs AS (
    SELECT *, coalesce(job_completion_date, DATE '2018-03-01') - create_date AS lead_days FROM {{product_pairs}}
)
SELECT job_company, job_num, line_company, mtl_seq, dense_rank() OVER (ORDER BY product_id) - 1 AS product_code,
       (dense_rank() OVER (ORDER BY job_status) - 1)::INT AS status_code,
       coalesce(lead_days, avg(lead_days) OVER ()) AS lead_time, est_unit_cost::DOUBLE AS unit_cost,
       year(create_date)::INT AS created_year, month(create_date)::INT AS created_month,
       day(create_date)::INT AS created_day, prod_qty::DOUBLE AS quantity
FROM pairs
