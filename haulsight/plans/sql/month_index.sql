-- Each order's month counted from July 2025.
SELECT order_id, date_diff('month', DATE '2025-07-01', order_date)::INT AS month_index FROM raw_shipments
