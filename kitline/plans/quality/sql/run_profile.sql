-- Counts of values and of different values per column.
WITH runs AS {{typed_runs}}, kinds(column_name, column_kind) AS (
    VALUES ('test_id', 'integer'), ('program', 'category'), ('test_area', 'category'),
           ('test_result', 'category'), ('start_time', 'timestamp'), ('end_time', 'timestamp'),
           ('station', 'text'), ('unit_serial', 'text'), ('operator_note', 'text'), ('logged_at', 'timestamp')
), cells AS (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM runs) ON COLUMNS(*) INTO NAME column_name VALUE cell
)
SELECT column_name, column_kind, (SELECT count(*) FROM runs) AS row_count, count(cell) AS non_null_count,
       count(DISTINCT cell) AS distinct_count
FROM kinds LEFT JOIN cells USING (column_name)
GROUP BY column_name, column_kind
