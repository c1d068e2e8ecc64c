-- Demand lines that are not fully covered.
SELECT company, job_num, mtl_seq, mtl_part_num, need_date, outstanding::DOUBLE AS required_qty,
       short::DOUBLE AS short_qty, est_unit_cost::DOUBLE AS est_unit_cost
FROM {{netted_lines}}
WHERE short > 0
