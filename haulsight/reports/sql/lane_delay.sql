-- The mean delay per lane.
SELECT
    origin_region,
    destination_region,
    round(avg(delay)::DECIMAL(30, 8), 2)::DOUBLE AS avg_delay_days,
    count(*) AS total_orders
FROM ${deliveries}
GROUP BY ALL
