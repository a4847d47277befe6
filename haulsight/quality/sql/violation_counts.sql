-- The rows that break each cleaning rule.
WITH kept AS ${drop_chrono_violations}
SELECT 'delivered_before_order' AS rule, count(*) AS violations
FROM raw_shipments WHERE actual_delivery_date < order_date
UNION ALL SELECT 'missing_segment', count(*) FROM kept WHERE customer_segment IS NULL
UNION ALL SELECT 'extreme_weight', count(*) FROM kept WHERE weight_kg > 50000
UNION ALL SELECT 'negative_cost', count(*) FROM kept WHERE freight_cost < 0
UNION ALL SELECT 'extreme_cost', count(*) FROM kept WHERE abs(freight_cost) > 1000000
UNION ALL SELECT 'missing_cost', count(*) FROM kept WHERE freight_cost IS NULL
