-- Each raw bill as a percentage of its order's value.
SELECT order_id, 100 * freight_cost / nullif(order_value, 0) AS cost_ratio_pct FROM ${load_shipments}
