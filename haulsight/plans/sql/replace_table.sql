-- The raw orders, unchanged by being stored as a table.
SELECT * FROM ${load_shipments}
