-- The raw orders with NaN as null. It is found as text, because DuckDB may answer numeric tests for it from
-- Parquet statistics, which leave NaN out.
SELECT * REPLACE (
    if(order_value::VARCHAR LIKE '%nan', NULL, order_value) AS order_value,
    if(weight_kg::VARCHAR LIKE '%nan', NULL, weight_kg) AS weight_kg,
    if(freight_cost::VARCHAR LIKE '%nan', NULL, freight_cost) AS freight_cost
)
FROM raw_shipments
