-- Every spelling in the five name columns, with its frequency.
SELECT column_name, value, count(*) AS row_count
FROM raw_shipments
UNPIVOT INCLUDE NULLS (
    value FOR column_name IN (shipping_mode, carrier, origin_region, destination_region, customer_segment)
)
GROUP BY ALL
