-- The components of each made part's latest job.
SELECT company, part_num, mtl_part_num, sum(required_qty) / prod_qty AS qty_per,
       max(est_unit_cost)::DOUBLE AS unit_cost, job_num
FROM {{manufacturing_lines}}
WHERE prod_qty > 0 AND create_date IS NOT NULL AND required_qty > 0 AND mtl_part_num <> part_num
GROUP BY company, part_num, mtl_part_num, job_num, prod_qty, create_date
QUALIFY rank() OVER (PARTITION BY company, part_num ORDER BY create_date DESC, job_num DESC) = 1
