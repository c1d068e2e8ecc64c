-- Every known part with its make-or-buy choice, lot rules and lead time.
WITH parts AS (
    SELECT company, part_num FROM part_master UNION SELECT company, part_num FROM job_head
    UNION SELECT company, part_num FROM job_mtl UNION SELECT company, part_num FROM po_detail
    UNION SELECT company, part_num FROM sales_orders
), made AS (
    SELECT company, part_num, avg(job_completion_date - create_date) AS job_days
    FROM job_head WHERE job_type = 'MFG' AND job_completion_date >= create_date GROUP BY ALL
)
SELECT company, part_num,
       CASE make_or_buy WHEN 'M' THEN 'make' WHEN 'B' THEN 'buy' ELSE if(has_bill, 'make', 'buy') END AS action,
       if(master.lot_size > 0, master.lot_size, 1) AS lot_size,
       if(master.min_order_qty > 0, master.min_order_qty, 0) AS min_order_qty,
       if(action = 'make', job_days, mean_delivery_days) AS observed_days,
       if(lead_time_days > 0, lead_time_days, coalesce(ceil(observed_days), 0))::INT AS lead_days,
       if(lead_time_days > 0, 'master', if(observed_days IS NULL, 'none', 'observed')) AS lead_source,
       if(lead_time_days > 0, observed_days - lead_time_days, NULL) AS lead_gap_days
FROM parts
LEFT JOIN part_master master USING (company, part_num)
LEFT JOIN made USING (company, part_num)
LEFT JOIN (SELECT DISTINCT company, part_num, true AS has_bill FROM {{current_bill_of_materials}})
    USING (company, part_num)
LEFT JOIN (FROM {{supplier_ranking}} WHERE supplier_rank = 1) USING (part_num)
WHERE part_num IS NOT NULL
