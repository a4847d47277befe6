-- The mean cost ratio, bill and order value per segment.
SELECT
    customer_segment,
    round(avg(100 * freight_cost / nullif(order_value, 0))::DECIMAL(30, 8), 2)::DOUBLE AS avg_freight_cost_pct,
    round(avg(freight_cost)::DECIMAL(30, 8), 2)::DOUBLE AS avg_freight_cost_inr,
    round(avg(order_value)::DECIMAL(30, 8), 2)::DOUBLE AS avg_order_value_inr,
    count(*) AS total_orders
FROM ${clean_shipments}
GROUP BY ALL
