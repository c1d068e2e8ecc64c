-- Material lines with their component named apart from the made part.
SELECT * RENAME (part_num AS mtl_part_num), required_qty - issued_qty - shipped_qty AS outstanding
FROM job_mtl
