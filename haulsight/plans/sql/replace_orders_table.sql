-- Monthly control totals of the cleaned orders.
SELECT
    strftime(order_date, '%Y-%m') AS order_month,
    count(*) AS row_count,
    count(DISTINCT order_id) AS distinct_orders,
    count(*) - count(actual_delivery_date) AS in_transit,
    sum(order_value) AS total_order_value,
    sum(weight_kg) AS total_weight_kg,
    sum(freight_cost) AS total_freight_cost
FROM ${clean_shipments}
GROUP BY ALL
