-- Each cleaned order's delivery and cost measures.
SELECT
    order_id,
    strftime(order_date, '%Y-%m') AS order_month,
    date_diff('month', DATE '2025-07-01', order_date)::INT AS month_index,
    (actual_delivery_date - promised_delivery_date)::INT AS delay_days,
    delay_days <= 0 AS on_time,
    CASE WHEN delay_days <= 0 THEN 'On-Time' WHEN delay_days > 0 THEN 'Late' END AS status,
    100 * freight_cost / nullif(order_value, 0) AS cost_ratio_pct
FROM ${clean_shipments}
