-- Control totals of the five planning tables.
WITH controls AS (
    SELECT 'job_head' AS table_name, company, prod_qty::DECIMAL(28, 5) AS amount FROM job_head
    UNION ALL SELECT 'job_mtl', company, required_qty FROM job_mtl
    UNION ALL SELECT 'part_qty', company, on_hand_qty FROM part_qty
    UNION ALL SELECT 'po_detail', company, unit_cost FROM po_detail
    UNION ALL SELECT 'po_rel', company, rel_qty FROM po_rel
)
SELECT table_name, company, count(*) AS row_count, coalesce(sum(amount), 0) AS control_total,
       count(*) - count(amount) AS null_count
FROM controls
GROUP BY ALL
