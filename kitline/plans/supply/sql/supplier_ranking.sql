-- Approved suppliers per component, best first.
SELECT part_num, supplier_id, count(*) AS receipt_count,
       (coalesce(sum(rejected_qty), 0) * 10000) / (sum(received_qty) * 10000) AS reject_rate,
       sum(receipt_date - order_date) / count(*) AS mean_delivery_days,
       (row_number() OVER (
           PARTITION BY part_num ORDER BY reject_rate, mean_delivery_days, supplier_id))::INT AS supplier_rank
FROM (SELECT DISTINCT * FROM po_receipts)
JOIN po_detail USING (company, po_num, po_line)
JOIN supplier_master USING (supplier_id)
WHERE received_qty > 0 AND receipt_date >= order_date AND part_num IS NOT NULL AND approved = 1
GROUP BY part_num, supplier_id
