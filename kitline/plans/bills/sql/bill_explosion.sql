-- The quantity of each component, at any depth, per unit of each made part.
SELECT company, part_num, mtl_part_num, sum(qty_per) AS total_qty_per, min(depth) AS min_depth,
       max(depth) AS max_depth, is_leaf
FROM {{bill_paths}}
GROUP BY ALL
