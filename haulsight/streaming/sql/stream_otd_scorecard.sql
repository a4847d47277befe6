-- The scorecard of the orders in the feed, each by its newest message.
SELECT
    strftime(order_date, '%Y-%m') AS order_month,
    carrier,
    origin_region,
    destination_region,
    count(*) AS total_orders,
    count(*) FILTER (actual_delivery_date <= promised_delivery_date) AS on_time_orders,
    round((100 * on_time_orders / total_orders)::DECIMAL(30, 8), 2)::DOUBLE AS on_time_percentage,
    CASE
        WHEN 100 * on_time_orders / total_orders > 85 THEN 'on_target'
        WHEN 100 * on_time_orders / total_orders < 80 THEN 'warning'
        ELSE 'below_target'
    END AS status
FROM ${live_messages}
WHERE actual_delivery_date >= order_date
GROUP BY order_month, carrier, origin_region, destination_region
