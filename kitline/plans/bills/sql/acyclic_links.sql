-- The links whose component does not lead back to their part.
SELECT link.*
FROM {{current_bill_of_materials}} link
ANTI JOIN {{reachable_parts}} back
    ON back.company = link.company AND upper_part = mtl_part_num AND lower_part = part_num
