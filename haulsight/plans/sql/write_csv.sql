-- The cleaned orders after a trip through CSV, which turns empty text into null.
SELECT * REPLACE (
    nullif(order_id, '') AS order_id,
    nullif(shipping_mode, '') AS shipping_mode,
    nullif(carrier, '') AS carrier,
    nullif(origin_region, '') AS origin_region,
    nullif(destination_region, '') AS destination_region,
    nullif(customer_segment, '') AS customer_segment
)
FROM ${clean_shipments}
