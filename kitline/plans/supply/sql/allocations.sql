-- The exact quantity that each demand line takes from each supply.
WITH demand AS (
    SELECT *, sum(outstanding) OVER (
        PARTITION BY company, mtl_part_num ORDER BY need_date NULLS LAST, job_num, mtl_seq) AS needed
    FROM {{demand_lines}}
    WHERE mtl_part_num IS DISTINCT FROM part_num
), supply AS (
    SELECT * RENAME (part_num AS mtl_part_num), sum(quantity) OVER (
        PARTITION BY company, part_num
        ORDER BY source_rank, receiving_date NULLS LAST, po_num, po_line, po_rel_num, source_ref) AS offered
    FROM {{supplies}}
)
SELECT company, job_num, mtl_seq, mtl_part_num, need_date, source, source_ref, receiving_date,
       least(needed, offered) - greatest(needed - outstanding, offered - quantity) AS allocated_qty,
       coalesce(receiving_date > need_date, false) AS is_late
FROM demand JOIN supply USING (company, mtl_part_num)
WHERE allocated_qty > 0
