-- The on-time rate per carrier.
SELECT
    carrier,
    count(*) AS total_orders,
    count(*) FILTER (on_time) AS on_time_orders,
    round(avg(100 * on_time::INT)::DECIMAL(30, 8), 2)::DOUBLE AS on_time_percentage
FROM ${deliveries}
GROUP BY ALL
