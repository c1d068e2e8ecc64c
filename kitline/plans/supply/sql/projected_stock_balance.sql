-- Stock through the coming flows, as of 2018-07-01.
WITH flows AS (
    SELECT company, part_num, receiving_date AS dated, quantity AS inflow, 0 AS outflow
    FROM {{supplies}}
    WHERE source <> 'inventory'
    UNION ALL SELECT company, mtl_part_num, need_date, 0, outstanding FROM {{demand_lines}}
), daily AS (
    SELECT company, part_num, if(dated > DATE '2018-07-01', dated, DATE '2018-07-01') AS balance_date,
           sum(inflow) AS inflow, sum(outflow) AS outflow
    FROM flows
    GROUP BY ALL
), balances AS (
    SELECT company, part_num, balance_date, inflow::DOUBLE AS inflow_qty, outflow::DOUBLE AS outflow_qty,
           (coalesce(stock, 0) + sum(inflow - outflow) OVER by_date)::DOUBLE AS balance_qty
    FROM daily LEFT JOIN {{stock_on_hand}} USING (company, part_num)
    WINDOW by_date AS (PARTITION BY company, part_num ORDER BY balance_date)
)
SELECT *, balance_date IS NOT DISTINCT FROM
           min(balance_date) FILTER (balance_qty < 0) OVER (PARTITION BY company, part_num) AS is_first_shortfall
FROM balances
