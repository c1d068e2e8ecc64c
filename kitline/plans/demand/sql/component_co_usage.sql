-- The five components that share the most jobs with each component.
WITH uses AS (
    SELECT company, job_num, mtl_part_num AS part, count(*) OVER (PARTITION BY mtl_part_num) AS jobs
    FROM {{manufacturing_lines}}
    GROUP BY company, job_num, mtl_part_num
)
SELECT own.part AS part_num,
       (row_number() OVER (PARTITION BY own.part ORDER BY count(*) DESC, other.part))::INT AS partner_rank,
       other.part AS other_part_num, count(*) AS shared_jobs, count(*) / own.jobs AS job_share
FROM uses own JOIN uses other USING (company, job_num)
WHERE own.part <> other.part
GROUP BY own.part, own.jobs, other.part
QUALIFY partner_rank <= 5
