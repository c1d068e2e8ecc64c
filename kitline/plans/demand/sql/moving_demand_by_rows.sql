-- Remaining quantity per made part and due date, over the last 7 and 30 rows.
SELECT part_num, req_due_date, sum(remaining)::DOUBLE AS remaining_qty,
       avg(sum(remaining)) OVER (by_date ROWS 6 PRECEDING) AS moving_avg_7,
       (sum(sum(remaining)) OVER (by_date ROWS 29 PRECEDING))::DOUBLE AS moving_sum_30
FROM {{unfinished_jobs}}
GROUP BY part_num, req_due_date
WINDOW by_date AS (PARTITION BY part_num ORDER BY req_due_date NULLS FIRST)
