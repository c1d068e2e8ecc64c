-- Spellings of a part number that differ only in case or trailing spaces.
WITH uses AS (
    SELECT part_num FROM job_head UNION ALL SELECT part_num FROM job_mtl
    UNION ALL SELECT part_num FROM part_qty UNION ALL SELECT part_num FROM po_detail
)
SELECT part_num, lower(rtrim(part_num, ' ')) AS folded_part_num, count(*) AS row_count,
       first(part_num) OVER (PARTITION BY folded_part_num ORDER BY row_count DESC, part_num) AS preferred_part_num
FROM uses
WHERE part_num IS NOT NULL
GROUP BY part_num
QUALIFY count(*) OVER (PARTITION BY folded_part_num) > 1
