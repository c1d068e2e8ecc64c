-- Purchase releases still to be delivered.
SELECT * FROM po_rel JOIN po_detail USING (company, po_num, po_line)
WHERE open_release = 1 AND open_line = 1 AND rel_qty > 0 AND part_num IS NOT NULL
