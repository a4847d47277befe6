-- The mean delay of every directed lane. Early deliveries offset late ones.
SELECT
    origin_region,
    destination_region,
    round(try_divide(sum(delay_sum), sum(delay_count)), 2) AS avg_delay_days,
    sum(orders) AS total_orders
FROM order_totals
WHERE delivered
GROUP BY ALL
