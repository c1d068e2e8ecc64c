-- The population stability index of each feature between the old and the new rows.
WITH features AS (FROM {{lead_time_feature_extract}}), numbers AS (
    SELECT data_slice, unnest(['lead_time', 'unit_cost', 'quantity']) AS feature_name,
           unnest([lead_time, unit_cost, quantity]) AS value
    FROM features
), edges AS (
    SELECT feature_name, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM (SELECT feature_name, list(value ORDER BY value) AS sorted
          FROM numbers WHERE data_slice = 'old' AND value IS NOT NULL GROUP BY ALL)
), binned AS (
    SELECT data_slice, feature_name,
           if(value IS NULL, NULL, coalesce(len([edge FOR edge IN edges IF edge < value]), 0))::VARCHAR AS bin
    FROM numbers LEFT JOIN edges USING (feature_name)
    UNION ALL
    SELECT data_slice, unnest(['product_id', 'job_status']), unnest([product_id, job_status]) FROM features
), counts AS (
    SELECT feature_name, count_if(data_slice = 'old') AS in_old, count_if(data_slice = 'new') AS in_new
    FROM binned GROUP BY feature_name, bin
), shares AS (
    SELECT feature_name, sum(in_old) OVER feature AS old_rows, sum(in_new) OVER feature AS new_rows,
           count(*) OVER feature AS bin_count,
           (2 * in_old + 1) / (2 * old_rows + bin_count) AS old_share,
           (2 * in_new + 1) / (2 * new_rows + bin_count) AS new_share
    FROM counts WINDOW feature AS (PARTITION BY feature_name)
)
SELECT feature_name, old_rows::BIGINT AS old_rows, new_rows::BIGINT AS new_rows, bin_count,
       sum((new_share - old_share) * ln(new_share / old_share)) AS stability_index
FROM shares WHERE old_rows > 0 AND new_rows > 0 GROUP BY ALL
