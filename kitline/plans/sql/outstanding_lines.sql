-- Lines of unfinished jobs that still wait for material.
SELECT *, coalesce(req_date, req_due_date) AS need_date
FROM {{unfinished_jobs}} JOIN {{material_lines}} USING (company, job_num)
WHERE outstanding > 0
