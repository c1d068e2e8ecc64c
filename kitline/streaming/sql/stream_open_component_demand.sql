-- Open demand per component once all job changes are applied.
WITH changed_jobs AS {{job_change_merge}}
SELECT company, mtl_part_num, sum(outstanding)::DOUBLE AS open_qty, count(DISTINCT job_num) AS job_count,
       min(need_date) AS first_need_date
FROM (WITH job_head AS (FROM changed_jobs) FROM {{demand_lines}})
GROUP BY ALL
