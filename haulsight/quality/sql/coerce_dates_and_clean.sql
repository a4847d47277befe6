-- Dates that are dates already stay as they are.
SELECT * FROM ${clean_shipments}
