-- The month with the most orders.
SELECT * FROM ${monthly_trend} ORDER BY total_orders DESC, order_month LIMIT 1
