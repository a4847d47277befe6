-- The share of each carrier's deliveries that kept their promise. Orders in transit count nowhere.
SELECT
    carrier,
    sum(orders) AS total_orders,
    sum(on_time) AS on_time_orders,
    round(100 * on_time_orders / total_orders, 2) AS on_time_percentage
FROM order_totals
WHERE delivered
GROUP BY carrier
