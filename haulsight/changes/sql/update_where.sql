-- June's Same Day manufacturing orders moved to Standard, and all other costs without their sign.
SELECT * EXCLUDE (moved) REPLACE (
    if(moved, 'Standard', shipping_mode) AS shipping_mode,
    promised_delivery_date + if(moved, 5, 0) AS promised_delivery_date,
    if(moved, NULL, abs(freight_cost)) AS freight_cost
)
FROM (
    SELECT *, shipping_mode = 'Same Day' AND customer_segment = 'Manufacturing' AND order_date >= '2026-06-01' AS moved
    FROM ${load_shipments}
)
