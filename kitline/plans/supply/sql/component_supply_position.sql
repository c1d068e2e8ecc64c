-- Open demand against the three kinds of supply, per part.
WITH flows AS (
    SELECT company, mtl_part_num AS part_num, 'demand' AS source, outstanding AS quantity FROM {{demand_lines}}
    UNION ALL SELECT company, part_num, 'stock', coalesce(on_hand_qty, 0) FROM part_qty
    UNION ALL SELECT company, part_num, source, quantity FROM {{supplies}} WHERE source <> 'inventory'
)
SELECT company, part_num,
       sum(if(source = 'demand', quantity, 0))::DOUBLE AS demand_qty,
       sum(if(source = 'stock', quantity, 0))::DOUBLE AS on_hand_qty,
       sum(if(source = 'purchase_order', quantity, 0))::DOUBLE AS on_order_qty,
       sum(if(source = 'job', quantity, 0))::DOUBLE AS in_production_qty,
       sum(if(source = 'demand', -quantity, quantity))::DOUBLE AS net_qty
FROM flows
GROUP BY company, part_num
HAVING demand_qty <> 0 OR on_hand_qty <> 0 OR on_order_qty <> 0 OR in_production_qty <> 0
