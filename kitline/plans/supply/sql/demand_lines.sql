-- What the lines of open jobs still need.
SELECT * FROM {{outstanding_lines}} WHERE job_closed = 0 AND mtl_part_num IS NOT NULL
