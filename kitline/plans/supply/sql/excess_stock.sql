-- Stock beyond open demand, at the last purchase price.
SELECT company, part_num, on_hand_qty, on_hand_qty - demand_qty AS excess_qty,
       (on_hand_qty - demand_qty) * (
           SELECT unit_cost FROM po_detail
           WHERE company = p.company AND part_num = p.part_num AND order_date IS NOT NULL AND unit_cost IS NOT NULL
           ORDER BY order_date DESC, po_num DESC, po_line DESC LIMIT 1) AS excess_value,
       on_order_qty,
       (SELECT max(create_date) FROM {{manufacturing_lines}}
        WHERE company = p.company AND mtl_part_num = p.part_num AND required_qty > 0) AS last_used_date
FROM {{component_supply_position}} p
WHERE on_hand_qty > demand_qty
