-- Features of every dated pair; open jobs end on 2018-03-01 and new data begins on 2018-01-01.
SELECT job_company, job_num, line_company, mtl_seq, if(year(create_date) < 2018, 'old', 'new') AS data_slice,
       product_id, create_date, coalesce(job_completion_date, DATE '2018-03-01') AS completion_date,
       (completion_date - create_date)::INT AS lead_time, prod_qty::DOUBLE AS quantity,
       est_unit_cost::DOUBLE AS unit_cost, job_status
FROM {{product_pairs}}
WHERE create_date IS NOT NULL
