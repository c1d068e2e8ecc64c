-- Errors of predicting new quantities by the product's old mean.
WITH features AS {{lead_time_feature_extract}}, known AS (FROM features WHERE data_slice = 'old'), errors AS (
    SELECT job_status, quantity - coalesce(product_mean, (SELECT avg(quantity) FROM known)) AS miss
    FROM features
    LEFT JOIN (SELECT product_id, avg(quantity) AS product_mean FROM known GROUP BY ALL) USING (product_id)
    WHERE data_slice = 'new'
)
SELECT coalesce(job_status, 'All') AS job_status, count(*) AS pair_count, avg(abs(miss)) AS mae,
       avg(miss ** 2) AS mse, sqrt(mse) AS rmse, 100 * mae / (SELECT avg(quantity) FROM known) AS mae_percent
FROM errors
GROUP BY ROLLUP (job_status)
HAVING count(miss) > 0
