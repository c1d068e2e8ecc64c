-- Quality, punctuality, delivery time and spend per supplier and year.
SELECT supplier_id, year(receipt_date)::INT AS receipt_year, supplier_name, count(*) AS receipt_count,
       coalesce(sum(rejected_qty), 0) / sum(received_qty) AS reject_rate,
       avg((receipt_date <= promise_dt)::INT) AS on_time_rate,
       median(receipt_date - order_date) FILTER (receipt_date >= order_date) AS median_delivery_days,
       sum(received_qty::DECIMAL(28, 4) * unit_cost)::DOUBLE AS spend
FROM (SELECT DISTINCT * FROM po_receipts)
JOIN po_detail USING (company, po_num, po_line)
LEFT JOIN po_rel USING (company, po_num, po_line, po_rel_num)
LEFT JOIN supplier_master USING (supplier_id)
WHERE received_qty > 0 AND receipt_date IS NOT NULL AND supplier_id IS NOT NULL
GROUP BY ALL
