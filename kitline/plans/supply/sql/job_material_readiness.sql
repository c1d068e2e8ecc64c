-- The state of each open job's materials.
SELECT company, job_num, count(mtl_seq) AS line_count, count(*) FILTER (short > 0) AS short_lines,
       count(*) FILTER (is_late) AS late_lines,
       CASE WHEN short_lines > 0 THEN 'short' WHEN late_lines > 0 THEN 'late'
            WHEN bool_or(is_incoming) THEN 'incoming' ELSE 'ready' END AS status,
       CASE WHEN status IN ('late', 'incoming') AND NOT bool_or(is_undated) THEN max(arrival) END AS ready_date
FROM {{unfinished_jobs}} job LEFT JOIN {{netted_lines}} USING (company, job_num)
WHERE job.job_closed = 0
GROUP BY company, job_num
