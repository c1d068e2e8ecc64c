-- Allocations as reported.
SELECT * REPLACE (allocated_qty::DOUBLE AS allocated_qty) FROM {{allocations}}
