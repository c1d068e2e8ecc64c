-- Products with new pairs and no old ones.
SELECT product_id, count(*) AS pair_count, sum(quantity) AS quantity, min(create_date) AS first_create_date
FROM {{lead_time_feature_extract}}
GROUP BY product_id
HAVING bool_and(data_slice = 'new')
