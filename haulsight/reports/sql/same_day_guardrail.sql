-- The cleaned Same Day orders that cost over a tenth of their value.
SELECT
    order_id,
    carrier,
    customer_segment,
    order_value,
    freight_cost,
    100 * freight_cost / nullif(order_value, 0) AS cost_ratio_pct
FROM ${clean_shipments}
WHERE shipping_mode = 'Same Day' AND 10 * freight_cost::DECIMAL(30, 6) > order_value::DECIMAL(30, 6)
