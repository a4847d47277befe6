-- The hundred different orders with the longest delay.
SELECT
    (row_number() OVER (ORDER BY delay DESC, order_id))::INT AS position,
    order_id,
    carrier,
    origin_region,
    destination_region,
    delay::INT AS delay_days
FROM (SELECT DISTINCT * FROM ${deliveries})
QUALIFY position <= 100
