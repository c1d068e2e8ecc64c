-- Rows checked and rows failing for each integrity rule.
SELECT 'job_without_lines' AS rule_name, count(*) AS rows_checked,
       count(*) FILTER (NOT EXISTS (FROM job_mtl WHERE company = j.company AND job_num = j.job_num)) AS rows_failing
FROM job_head j
UNION ALL
SELECT 'shared_job_num', count(*),
       count(*) FILTER (EXISTS (FROM job_head WHERE company <> j.company AND job_num = j.job_num))
FROM job_head j
UNION ALL
SELECT 'completed_before_created', count(*), count(*) FILTER (job_completion_date < create_date) FROM job_head
UNION ALL
SELECT 'line_without_job', count(*),
       count(*) FILTER (NOT EXISTS (FROM job_head WHERE company = m.company AND job_num = m.job_num))
FROM job_mtl m
UNION ALL
SELECT 'negative_stock', count(*), count(*) FILTER (on_hand_qty < 0) FROM part_qty
UNION ALL
SELECT 'unknown_supplier', count(*),
       count(supplier_id) FILTER (supplier_id NOT IN (SELECT supplier_id FROM supplier_master))
FROM po_detail
UNION ALL
SELECT 'release_without_line', count(*), count(*) FILTER (po_detail.company IS NULL)
FROM po_rel LEFT JOIN po_detail USING (company, po_num, po_line)
UNION ALL
SELECT 'open_release_on_closed_line', count(*), count(*) FILTER (open_release = 1 AND open_line = 0)
FROM po_rel LEFT JOIN po_detail USING (company, po_num, po_line)
UNION ALL
SELECT 'identical_open_release', count(*), count(*) FILTER (open_release = 1 AND EXISTS (
           FROM po_rel
           WHERE company = r.company AND po_num = r.po_num AND po_line = r.po_line AND po_rel_num <> r.po_rel_num
             AND open_release = 1 AND promise_dt = r.promise_dt AND rel_qty = r.rel_qty))
FROM po_rel r
