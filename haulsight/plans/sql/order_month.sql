-- Each order's month.
SELECT order_id, strftime(order_date, '%Y-%m') AS order_month FROM raw_shipments
