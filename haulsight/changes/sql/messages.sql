-- Each message of the feed once, with NaN as null.
SELECT DISTINCT * REPLACE (
    if(order_value::VARCHAR LIKE '%nan', NULL, order_value) AS order_value,
    if(weight_kg::VARCHAR LIKE '%nan', NULL, weight_kg) AS weight_kg,
    if(freight_cost::VARCHAR LIKE '%nan', NULL, freight_cost) AS freight_cost
)
FROM shipment_updates
