-- Open releases with their promise shifted by the supplier's median and 90th percentile of lateness.
WITH lateness AS (
    SELECT supplier_id, count(*) AS receipts,
           quantile_cont((receipt_date - promise_dt)::DECIMAL(18, 3), [0.5, 0.9]) AS days_late
    FROM (SELECT DISTINCT * FROM po_receipts)
    JOIN po_detail USING (company, po_num, po_line)
    JOIN po_rel USING (company, po_num, po_line, po_rel_num)
    WHERE received_qty > 0 AND receipt_date IS NOT NULL AND promise_dt IS NOT NULL
    GROUP BY ALL
)
SELECT company, po_num, po_line, po_rel_num, part_num, supplier_id, promise_dt,
       coalesce(receipts, 0) AS past_receipts, promise_dt + ceil(round(days_late[1], 1))::INT AS expected_date,
       promise_dt + ceil(round(days_late[2], 1))::INT AS cautious_date
FROM {{open_releases}} LEFT JOIN lateness USING (supplier_id)
