-- Delivery and spend totals for every subset of month, carrier, mode and segment.
SELECT
    grouping(order_month, carrier, shipping_mode, customer_segment)::INT AS rolled_up,
    order_month,
    carrier,
    shipping_mode,
    customer_segment,
    count(*) AS total_orders,
    count(actual_delivery_date) AS delivered_orders,
    count(*) FILTER (actual_delivery_date <= promised_delivery_date) AS on_time_orders,
    avg(actual_delivery_date - promised_delivery_date) AS avg_delay_days,
    sum(freight_cost) AS total_spend
FROM (SELECT *, strftime(order_date, '%Y-%m') AS order_month FROM ${clean_shipments})
GROUP BY CUBE (order_month, carrier, shipping_mode, customer_segment)
HAVING count(*) > 0
