-- The cost of all bought material in one unit of each made part.
SELECT company, part_num, coalesce(sum(qty_per * unit_cost) FILTER (is_leaf), 0) AS rolled_cost,
       coalesce(sum(qty_per * unit_cost) FILTER (depth = 1), 0) AS single_level_cost,
       NOT bool_or(is_leaf AND unit_cost IS NULL) AS is_fully_priced
FROM {{bill_paths}}
GROUP BY ALL
