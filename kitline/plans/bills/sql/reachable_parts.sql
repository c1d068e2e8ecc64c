-- Every pair of parts of which the first leads to the second.
WITH RECURSIVE links AS {{current_bill_of_materials}}, reach AS (
    SELECT company, part_num AS upper_part, mtl_part_num AS lower_part FROM links
    UNION
    SELECT links.company, upper_part, mtl_part_num
    FROM reach JOIN links ON links.company = reach.company AND part_num = lower_part
)
SELECT * FROM reach
