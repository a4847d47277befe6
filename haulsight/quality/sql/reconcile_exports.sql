-- Each valid depot line against head office's order of the same id.
WITH compared AS (
    SELECT
        file_name,
        line_no,
        d.order_id,
        h.order_id IS NOT NULL AS known,
        concat_ws(
            ',',
            if(d.order_date != h.order_date, 'order_date', NULL),
            if(d.shipping_mode IS DISTINCT FROM nullif(h.shipping_mode, ''), 'shipping_mode', NULL),
            if(d.carrier IS DISTINCT FROM nullif(h.carrier, ''), 'carrier', NULL),
            if(d.origin_region IS DISTINCT FROM nullif(h.origin_region, ''), 'origin_region', NULL),
            if(d.destination_region IS DISTINCT FROM nullif(h.destination_region, ''), 'destination_region', NULL),
            if(d.order_value IS DISTINCT FROM h.order_value, 'order_value', NULL),
            if(d.weight_kg IS DISTINCT FROM h.weight_kg, 'weight_kg', NULL),
            if(d.customer_segment IS DISTINCT FROM nullif(h.customer_segment, ''), 'customer_segment', NULL),
            if(d.promised_delivery_date != h.promised_delivery_date, 'promised_delivery_date', NULL),
            if(d.actual_delivery_date IS DISTINCT FROM h.actual_delivery_date, 'actual_delivery_date', NULL),
            if(d.freight_cost IS DISTINCT FROM h.freight_cost, 'freight_cost', NULL)
        ) AS names
    FROM ${depot_orders} AS d
    LEFT JOIN (SELECT DISTINCT * FROM ${load_shipments}) AS h ON d.order_id = h.order_id
)
SELECT
    file_name,
    line_no,
    order_id,
    CASE WHEN NOT known THEN 'unknown_order' WHEN names = '' THEN 'equal' ELSE 'different' END AS outcome,
    if(outcome = 'different', names, NULL) AS differing_columns
FROM compared
