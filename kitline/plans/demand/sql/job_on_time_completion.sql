-- Punctuality of the jobs due before 2018-07-01.
SELECT company, date_trunc('month', req_due_date)::DATE AS due_month, count(*) AS job_count,
       count(*) FILTER (job_completion_date <= req_due_date) AS on_time_jobs,
       count(*) FILTER (job_completion_date > req_due_date) AS late_jobs,
       count(*) FILTER (job_completion_date IS NULL) AS unfinished_jobs,
       on_time_jobs / job_count AS on_time_rate,
       avg(job_completion_date - req_due_date) FILTER (job_completion_date > req_due_date) AS mean_days_late
FROM job_head
WHERE job_type = 'MFG' AND req_due_date < DATE '2018-07-01'
GROUP BY company, due_month
