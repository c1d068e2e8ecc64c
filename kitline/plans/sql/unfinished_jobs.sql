-- Released manufacturing jobs that are not held and have quantity left.
SELECT *, prod_qty - qty_completed AS remaining
FROM job_head
WHERE job_type = 'MFG' AND job_released = 1 AND job_held = 0 AND prod_qty > qty_completed
