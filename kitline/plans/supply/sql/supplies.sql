-- Everything that can meet demand, with the rank of its source.
SELECT company, part_num, 1 AS source_rank, 'inventory' AS source, '' AS source_ref, stock AS quantity
FROM {{stock_on_hand}}
WHERE stock > 0
UNION ALL BY NAME
SELECT company, part_num, 2 AS source_rank, 'purchase_order' AS source,
       concat_ws('/', po_num, po_line, po_rel_num) AS source_ref, rel_qty AS quantity,
       promise_dt AS receiving_date, po_num, po_line, po_rel_num
FROM {{open_releases}}
UNION ALL BY NAME
SELECT company, part_num, 3 AS source_rank, 'job' AS source, job_num AS source_ref, remaining AS quantity,
       req_due_date AS receiving_date
FROM {{unfinished_jobs}}
WHERE job_closed = 0 AND part_num IS NOT NULL
