-- Each order's repairs, found by setting its raw row against its cleaned one.
WITH orders AS (
    SELECT raw.*, new.customer_segment AS new_segment, new.weight_kg AS new_weight, new.freight_cost AS new_cost
    FROM (SELECT DISTINCT * FROM ${load_shipments}) AS raw
    JOIN (SELECT DISTINCT * FROM ${clean_shipments}) AS new USING (order_id)
)
SELECT order_id, 'extreme_weight' AS rule, weight_kg AS old_amount, new_weight AS new_amount, NULL AS new_segment
FROM orders WHERE weight_kg > 50000
UNION SELECT order_id, 'missing_segment', NULL, NULL, new_segment FROM orders WHERE customer_segment IS NULL
UNION SELECT order_id, 'negative_cost', freight_cost, -freight_cost, NULL FROM orders WHERE freight_cost < 0
UNION SELECT order_id, 'extreme_cost', abs(freight_cost), new_cost, NULL FROM orders WHERE abs(freight_cost) > 1000000
UNION SELECT order_id, 'missing_cost', NULL, new_cost, NULL FROM orders WHERE freight_cost IS NULL
UNION SELECT order_id, 'delivered_before_order', NULL, NULL, NULL
FROM raw_shipments WHERE actual_delivery_date < order_date
