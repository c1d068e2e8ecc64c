-- Jobs in progress on each day through 2018-06-30.
WITH jobs AS (
    FROM job_head WHERE job_type = 'MFG' AND prod_qty > 0 AND create_date < DATE '2018-07-01'
), calendar AS (
    SELECT company,
           unnest(generate_series(min(create_date), DATE '2018-06-30', INTERVAL 1 DAY))::DATE AS backlog_date
    FROM jobs
    GROUP BY company
)
SELECT calendar.company, backlog_date, count(job_num) AS open_jobs,
       coalesce(sum(prod_qty), 0)::DOUBLE AS open_qty,
       count(*) FILTER (req_due_date < backlog_date) AS overdue_jobs
FROM calendar
LEFT JOIN jobs ON jobs.company = calendar.company AND create_date <= backlog_date
    AND backlog_date < coalesce(job_completion_date, DATE '9999-12-31')
GROUP BY ALL
