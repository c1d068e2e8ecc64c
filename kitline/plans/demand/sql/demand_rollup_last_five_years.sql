-- The roll-up from five years before 2018-07-01 onward.
SELECT * EXCLUDE (demand_lead_time) FROM {{demand_rollup_by_due_date}} WHERE req_due_date >= DATE '2013-07-01'
