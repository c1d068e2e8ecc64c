-- One order line per uncovered component, with its best supplier.
WITH needs AS (
    SELECT company, mtl_part_num, sum(short)::DOUBLE AS order_qty, min(need_date) AS need_date,
           sum(short * est_unit_cost)::DOUBLE AS est_cost
    FROM {{netted_lines}}
    WHERE short > 0
    GROUP BY ALL
)
SELECT needs.*, supplier_id, supplier_name, need_date - ceil(mean_delivery_days)::INT AS order_by_date
FROM needs
LEFT JOIN {{supplier_ranking}} ON part_num = mtl_part_num AND supplier_rank = 1
LEFT JOIN supplier_master USING (supplier_id)
