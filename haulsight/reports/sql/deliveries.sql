-- The completed deliveries with their month, durations and verdict.
SELECT
    *,
    strftime(order_date, '%Y-%m') AS order_month,
    date_diff('month', DATE '2025-07-01', order_date) AS month_no,
    actual_delivery_date - promised_delivery_date AS delay,
    actual_delivery_date - order_date AS transit,
    delay <= 0 AS on_time
FROM ${delivered_only}
