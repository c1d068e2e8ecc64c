-- Lines of open jobs that stock plus one open release cannot cover.
WITH offers AS (
    SELECT job_num, part_num, revision_num, req_due_date, prod_qty, qty_completed, mtl_seq, mtl_part_num,
           required_qty, issued_qty, outstanding, req_date, promise_dt, rel_qty,
           coalesce(sum(on_hand_qty), 0) AS stock
    FROM {{lines_beside_supply}}
    WHERE job_closed = 0 AND job_released = 1 AND job_held = 0 AND prod_qty > qty_completed AND outstanding > 0
    GROUP BY ALL
), dated AS (
    SELECT *, coalesce(req_date, req_due_date) AS needed, stock + coalesce(rel_qty, 0) AS available FROM offers
)
SELECT job_num, part_num, revision_num, req_due_date, (prod_qty - qty_completed)::DOUBLE AS remaining_qty,
       mtl_seq, mtl_part_num, needed AS req_date, coalesce(promise_dt, needed - 2) AS promise_dt,
       outstanding::DOUBLE AS required_qty, available::DOUBLE AS available_qty,
       (outstanding - available)::DOUBLE AS short_qty
FROM dated
WHERE outstanding > available
