-- Stock per company and part.
SELECT company, part_num, sum(on_hand_qty) AS stock FROM part_qty GROUP BY ALL
