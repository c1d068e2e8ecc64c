-- Every demand line with what its allocations leave short, and a summary of them.
SELECT *, outstanding - coalesce(allocated, 0) AS short
FROM {{demand_lines}}
LEFT JOIN (
    SELECT company, job_num, mtl_seq, sum(allocated_qty) AS allocated, bool_or(is_late) AS is_late,
           bool_or(source <> 'inventory') AS is_incoming, max(receiving_date) AS arrival,
           bool_or(source <> 'inventory' AND receiving_date IS NULL) AS is_undated
    FROM {{allocations}}
    GROUP BY ALL
) USING (company, job_num, mtl_seq)
