-- Parts that lead to each other.
WITH pairs AS {{reachable_parts}}
SELECT forth.company, forth.upper_part AS part_num, min(forth.lower_part) AS loop_id, count(*) AS loop_size
FROM pairs forth
JOIN pairs back ON back.company = forth.company
    AND back.upper_part = forth.lower_part AND back.lower_part = forth.upper_part
GROUP BY ALL
