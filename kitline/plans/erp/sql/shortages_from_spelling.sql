-- Quantities to order that differ once every part number is given its preferred spelling.
WITH preferred AS (SELECT part_num, preferred_part_num AS spelling FROM {{part_number_variants}}),
     jobs AS (FROM job_head LEFT JOIN preferred USING (part_num)),
     lines AS (FROM job_mtl LEFT JOIN preferred USING (part_num)),
     stocks AS (FROM part_qty LEFT JOIN preferred USING (part_num)),
     purchases AS (FROM po_detail LEFT JOIN preferred USING (part_num)),
     as_spelt AS (
         SELECT company, coalesce(spelling, mtl_part_num) AS mtl_part_num, sum(quantity) AS quantity
         FROM {{order_quantities}} LEFT JOIN preferred ON part_num = mtl_part_num
         GROUP BY ALL
     ),
     merged AS (
         WITH job_head AS (SELECT * REPLACE (coalesce(spelling, part_num) AS part_num) FROM jobs),
              job_mtl AS (SELECT * REPLACE (coalesce(spelling, part_num) AS part_num) FROM lines),
              part_qty AS (SELECT * REPLACE (coalesce(spelling, part_num) AS part_num) FROM stocks),
              po_detail AS (SELECT * REPLACE (coalesce(spelling, part_num) AS part_num) FROM purchases)
         FROM {{order_quantities}}
     )
SELECT company, mtl_part_num AS part_num, coalesce(as_spelt.quantity, 0)::DOUBLE AS short_qty,
       coalesce(merged.quantity, 0)::DOUBLE AS merged_short_qty, short_qty - merged_short_qty AS avoidable_qty
FROM as_spelt FULL JOIN merged USING (company, mtl_part_num)
WHERE as_spelt.quantity IS DISTINCT FROM merged.quantity
