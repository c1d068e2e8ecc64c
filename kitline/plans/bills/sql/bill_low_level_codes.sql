-- Each part's deepest use and the number of end products above it.
WITH parts AS (
    SELECT DISTINCT company, unnest([part_num, mtl_part_num]) AS part FROM {{current_bill_of_materials}}
)
SELECT parts.company, part AS part_num, coalesce(max(depth), 0) AS low_level_code,
       count(DISTINCT path.part_num) FILTER (is_from_top) AS end_product_count
FROM parts LEFT JOIN {{bill_paths}} path ON path.company = parts.company AND mtl_part_num = part
GROUP BY ALL
