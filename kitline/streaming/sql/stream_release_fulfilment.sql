-- Accepted and outstanding quantity of each release with a receipt.
WITH received AS (
    SELECT company, po_num, po_line, po_rel_num, rel_qty, count(*) AS receipt_count,
           sum(coalesce(received_qty, 0) - coalesce(rejected_qty, 0)) AS accepted,
           max(receipt_date) AS last_receipt_date
    FROM (SELECT DISTINCT * FROM po_receipts) JOIN po_rel USING (company, po_num, po_line, po_rel_num)
    GROUP BY ALL
)
SELECT company, po_num, po_line, po_rel_num, receipt_count, accepted::DOUBLE AS accepted_qty,
       if(accepted > rel_qty, 0, rel_qty - accepted)::DOUBLE AS outstanding_qty, last_receipt_date
FROM received
