-- Estimated cost against the last price known when each job was created.
WITH prices AS (
    FROM po_detail
    WHERE unit_cost IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY company, part_num, order_date ORDER BY po_num DESC, po_line DESC) = 1
), priced AS (
    SELECT line.*, unit_cost AS price, required_qty::DECIMAL(28, 4) AS quantity
    FROM {{manufacturing_lines}} line
    ASOF JOIN prices ON prices.company = line.company AND prices.part_num = mtl_part_num AND create_date >= order_date
    WHERE required_qty > 0 AND est_unit_cost IS NOT NULL
)
SELECT company, mtl_part_num AS part_num, year(create_date)::INT AS created_year, count(*) AS line_count,
       sum(quantity * est_unit_cost)::DOUBLE AS estimated_cost, sum(quantity * price)::DOUBLE AS purchase_cost,
       sum(quantity * (price - est_unit_cost))::DOUBLE AS cost_variance
FROM priced
GROUP BY ALL
