-- The order lines placed on 2018-07-01.
WITH needs AS (
    SELECT company, mtl_part_num AS part_num, sum(short) AS order_qty, min(need_date) AS need_date
    FROM {{netted_lines}} WHERE short > 0 GROUP BY ALL
), numbers AS (
    SELECT company, max(po_num) AS highest
    FROM (SELECT company, po_num FROM po_detail UNION ALL SELECT company, po_num FROM po_rel) GROUP BY ALL
), costs AS (
    SELECT company, part_num, supplier_id, last(unit_cost ORDER BY order_date, po_num, po_line) AS unit_cost
    FROM po_detail WHERE unit_cost IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
), ordered AS (
    SELECT *, greatest(order_qty, min_order_qty) AS wanted
    FROM needs
    JOIN {{part_planning_parameters}} USING (company, part_num)
    JOIN {{supplier_ranking}} USING (part_num)
    WHERE action = 'buy' AND supplier_rank = 1
)
SELECT company, coalesce(highest, 0) + dense_rank() OVER (PARTITION BY company ORDER BY supplier_id) AS po_num,
       row_number() OVER (PARTITION BY company, supplier_id ORDER BY part_num) AS po_line, supplier_id, part_num,
       if(wanted % lot_size = 0, wanted, wanted - wanted % lot_size + lot_size) AS rel_qty,
       greatest(need_date, DATE '2018-07-01' + lead_days) AS promise_dt, unit_cost
FROM ordered
LEFT JOIN numbers USING (company)
LEFT JOIN costs USING (company, part_num, supplier_id)
