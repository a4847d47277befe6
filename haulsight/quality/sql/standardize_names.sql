-- The raw orders with each name in its most frequent spelling.
WITH corrections AS (SELECT map(list(column_name || '=' || value), list(usual_value)) AS usual FROM ${name_variants})
SELECT orders.* REPLACE (
    coalesce(usual['shipping_mode=' || shipping_mode], shipping_mode) AS shipping_mode,
    coalesce(usual['carrier=' || carrier], carrier) AS carrier,
    coalesce(usual['origin_region=' || origin_region], origin_region) AS origin_region,
    coalesce(usual['destination_region=' || destination_region], destination_region) AS destination_region,
    coalesce(usual['customer_segment=' || customer_segment], customer_segment) AS customer_segment
)
FROM ${load_shipments} AS orders, corrections
