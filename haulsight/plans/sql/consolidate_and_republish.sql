-- What became of each source's orders. The inner `raw_shipments` makes the cleaning apply to the consolidated ones.
WITH orders AS MATERIALIZED (
    SELECT *, 'feed' AS source, change_type = 'cancelled' AS cancelled FROM ${messages}
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
    UNION ALL BY NAME
    SELECT DISTINCT *, 'stored' AS source, false AS cancelled
    FROM ${load_shipments} ANTI JOIN shipment_updates USING (order_id)
    UNION ALL BY NAME
    SELECT *, 'depot' AS source, false AS cancelled
    FROM ${append_exported_orders} ANTI JOIN shipment_updates USING (order_id)
),
published AS (
    WITH raw_shipments AS (SELECT * FROM orders WHERE NOT cancelled)
    SELECT * FROM ${clean_shipments}
)
SELECT
    orders.source,
    strftime(orders.order_date, '%Y-%m') AS order_month,
    count(*) AS total_orders,
    count(*) FILTER (orders.cancelled) AS cancelled_orders,
    count(*) FILTER (NOT orders.cancelled AND published.order_id IS NULL) AS dropped_orders,
    count(published.order_id) AS published_orders,
    count(*) FILTER (published.actual_delivery_date <= published.promised_delivery_date) AS on_time_orders,
    sum(published.weight_kg) AS total_weight_kg,
    sum(published.freight_cost) AS total_freight_cost
FROM orders LEFT JOIN published ON orders.order_id = published.order_id
GROUP BY ALL
