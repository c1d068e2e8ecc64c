-- Order quantities that differ once the job changes are applied.
WITH changed_jobs AS {{job_change_merge}},
     earlier AS {{order_quantities}},
     later AS (WITH job_head AS (FROM changed_jobs) FROM {{order_quantities}})
SELECT company, mtl_part_num, coalesce(earlier.quantity, 0)::DOUBLE AS old_qty,
       coalesce(later.quantity, 0)::DOUBLE AS new_qty,
       CASE WHEN old_qty = 0 THEN 'add' WHEN new_qty = 0 THEN 'drop'
            WHEN new_qty > old_qty THEN 'raise' ELSE 'lower' END AS action
FROM earlier FULL JOIN later USING (company, mtl_part_num)
WHERE earlier.quantity IS DISTINCT FROM later.quantity
