-- Producing jobs paired with lines by job number alone.
SELECT job.company AS job_company, job_num, line.company AS line_company, mtl_seq,
       line.part_num AS product_id, required_qty, est_unit_cost, prod_qty, create_date, job_completion_date,
       if(job_completion_date IS NULL, 'Open', 'Closed') AS job_status
FROM job_head job JOIN job_mtl line USING (job_num)
WHERE job_type = 'MFG' AND prod_qty > 0 AND length(rtrim(line.part_num, ' ')) > 5
