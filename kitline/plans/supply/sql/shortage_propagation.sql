-- Jobs that are short or wait for one that is, with the nearest such job.
WITH RECURSIVE waits AS (
    SELECT DISTINCT company, job_num, source_ref FROM {{allocations}} WHERE source = 'job'
), chains AS (
    SELECT DISTINCT company, job_num, [job_num] AS chain FROM {{components_to_order}}
    UNION ALL
    SELECT waits.company, waits.job_num, list_append(chain, waits.job_num)
    FROM chains JOIN waits ON waits.company = chains.company AND waits.source_ref = chains.job_num
    WHERE NOT list_contains(chain, waits.job_num)
)
SELECT company, job_num, (len(chain) - 1)::INT AS hops, chain[1] AS cause_job_num
FROM chains
QUALIFY row_number() OVER (PARTITION BY company, job_num ORDER BY hops, cause_job_num) = 1
