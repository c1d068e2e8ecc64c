-- Monthly demand and cost computed afresh over the changed jobs.
WITH changed_jobs AS {{job_change_merge}}
SELECT * FROM (WITH job_head AS (FROM changed_jobs) FROM {{monthly_demand_and_cost}})
