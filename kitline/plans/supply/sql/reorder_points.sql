-- Safety stock and reorder point from the 52 weeks ending on 2018-07-01.
WITH used AS (
    SELECT company, mtl_part_num AS part_num,
           floor((DATE '2018-07-01' - coalesce(req_date, req_due_date)) / 7) AS weeks_ago,
           sum(required_qty) AS quantity
    FROM {{manufacturing_lines}}
    WHERE required_qty > 0 AND weeks_ago BETWEEN 0 AND 51
    GROUP BY ALL
), calendar AS (
    SELECT company, part_num, unnest(range(52)) AS weeks_ago FROM used GROUP BY company, part_num
), weekly AS (
    SELECT company, part_num, avg(coalesce(quantity, 0)) AS weekly_mean,
           stddev_samp(coalesce(quantity, 0)) AS weekly_stddev
    FROM calendar LEFT JOIN used USING (company, part_num, weeks_ago)
    GROUP BY ALL
)
SELECT weekly.*, mean_delivery_days / 7 AS lead_weeks, 1.645 * weekly_stddev * sqrt(lead_weeks) AS safety_stock,
       weekly_mean * lead_weeks + safety_stock AS reorder_point, coalesce(stock, 0)::DOUBLE AS on_hand_qty
FROM weekly JOIN {{supplier_ranking}} USING (part_num) LEFT JOIN {{stock_on_hand}} USING (company, part_num)
WHERE supplier_rank = 1
