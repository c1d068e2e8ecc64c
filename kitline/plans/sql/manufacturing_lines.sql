-- Every line of a manufacturing job, with the job.
SELECT * FROM job_head JOIN {{material_lines}} USING (company, job_num) WHERE job_type = 'MFG'
