-- Every path through the bills, with the product of its quantities and the cost on its last link.
WITH RECURSIVE steps AS {{acyclic_links}}, paths AS (
    SELECT company, part_num, mtl_part_num, qty_per, unit_cost, 1 AS depth FROM steps
    UNION ALL
    SELECT paths.company, paths.part_num, steps.mtl_part_num, paths.qty_per * steps.qty_per,
           steps.unit_cost, depth + 1
    FROM paths JOIN steps ON steps.company = paths.company AND steps.part_num = paths.mtl_part_num
)
SELECT *,
       NOT EXISTS (FROM steps WHERE company = paths.company AND part_num = paths.mtl_part_num) AS is_leaf,
       NOT EXISTS (FROM steps WHERE company = paths.company AND mtl_part_num = paths.part_num) AS is_from_top
FROM paths
