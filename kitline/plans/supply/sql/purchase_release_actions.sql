-- What each open release serves, and what to do about its date.
WITH served AS (
    SELECT purchase.company, po_num, po_line, po_rel_num, part_num, rel_qty, promise_dt,
           coalesce(sum(allocated_qty), 0) AS taken, min(need_date) AS first_need_date
    FROM {{open_releases}} purchase
    LEFT JOIN {{allocations}} allocation ON allocation.company = purchase.company
        AND source = 'purchase_order' AND source_ref = concat_ws('/', po_num, po_line, po_rel_num)
    GROUP BY ALL
)
SELECT company, po_num, po_line, po_rel_num, part_num, taken::DOUBLE AS allocated_qty,
       (rel_qty - taken)::DOUBLE AS spare_qty, first_need_date,
       CASE WHEN taken = 0 THEN 'unneeded' WHEN promise_dt > first_need_date THEN 'expedite'
            WHEN promise_dt < first_need_date THEN 'defer' WHEN promise_dt = first_need_date THEN 'keep'
            ELSE 'undated' END AS action
FROM served
