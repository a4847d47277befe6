-- The mean cost ratio, bill and order value per mode, and per mode and segment.
SELECT
    if(grouping(customer_segment) = 1, 'mode', 'mode_segment') AS level,
    shipping_mode,
    customer_segment,
    avg(100 * freight_cost / nullif(order_value, 0)) AS avg_freight_cost_pct,
    avg(freight_cost) AS avg_freight_cost_inr,
    avg(order_value) AS avg_order_value_inr,
    count(*) AS total_orders
FROM ${clean_shipments}
GROUP BY shipping_mode, ROLLUP (customer_segment)
