-- The first 1,000 old and 100 new feature rows.
SELECT data_slice, (row_number() OVER in_order)::INT AS row_no, * EXCLUDE (data_slice)
FROM {{lead_time_feature_extract}}
WINDOW in_order AS (PARTITION BY data_slice ORDER BY create_date, job_num, mtl_seq, job_company, line_company)
QUALIFY row_no <= if(data_slice = 'old', 1000, 100)
