-- Each manufacturing line once per warehouse row and open purchase row of its component.
SELECT line.*, stock.on_hand_qty, purchase.promise_dt, purchase.rel_qty
FROM {{manufacturing_lines}} line
LEFT JOIN part_qty stock ON stock.company = line.company AND stock.part_num = line.mtl_part_num
LEFT JOIN (
    SELECT * FROM po_detail LEFT JOIN (FROM po_rel WHERE open_release = 1) USING (company, po_num, po_line)
    WHERE open_line = 1
) purchase ON purchase.company = line.company AND purchase.part_num = line.mtl_part_num
