-- The graded on-time rate per month, carrier and lane.
SELECT
    order_month,
    carrier,
    origin_region,
    destination_region,
    count(*) AS total_orders,
    count(*) FILTER (on_time) AS on_time_orders,
    round((100 * on_time_orders / total_orders)::DECIMAL(30, 8), 2)::DOUBLE AS on_time_percentage,
    CASE
        WHEN 100 * on_time_orders / total_orders > 85 THEN 'on_target'
        WHEN 100 * on_time_orders / total_orders < 80 THEN 'warning'
        ELSE 'below_target'
    END AS status
FROM ${deliveries}
GROUP BY order_month, carrier, origin_region, destination_region
