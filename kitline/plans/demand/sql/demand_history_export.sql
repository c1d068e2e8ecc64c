-- The roll-up of all released jobs, also by unit cost.
WITH offers AS (
    SELECT job_num, part_num, revision_num, req_due_date, prod_qty, qty_completed, mtl_seq, mtl_part_num,
           required_qty, issued_qty, shipped_qty, outstanding, est_unit_cost, req_date, promise_dt, rel_qty,
           sum(on_hand_qty) AS stock
    FROM {{lines_beside_supply}}
    WHERE job_released = 1 AND prod_qty > 0
    GROUP BY ALL
)
SELECT part_num, revision_num, mtl_part_num, est_unit_cost, req_due_date,
       sum(prod_qty - qty_completed)::DOUBLE AS total_remaining_qty,
       sum(outstanding)::DOUBLE AS total_required_qty,
       coalesce(sum(stock), 0)::DOUBLE AS total_on_hand_qty,
       coalesce(sum(rel_qty), 0)::DOUBLE AS total_rel_qty,
       (max(req_due_date) - min(req_due_date))::INT AS demand_lead_time
FROM offers
GROUP BY ALL
