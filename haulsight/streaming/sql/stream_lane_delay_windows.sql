-- Each confirmation received within 72 hours, counted in the seven windows that hold its day.
SELECT
    window_start,
    origin_region,
    destination_region,
    count(*) AS deliveries,
    count(*) FILTER (actual_delivery_date > promised_delivery_date) AS late_deliveries,
    avg(actual_delivery_date - promised_delivery_date) AS avg_delay_days
FROM (SELECT *, changed_at::DATE - unnest(range(7))::INT AS window_start FROM ${messages})
WHERE change_type = 'delivered' AND actual_delivery_date >= order_date AND received_at <= changed_at + INTERVAL 72 HOUR
GROUP BY ALL
