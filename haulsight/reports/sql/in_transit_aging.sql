-- The different undelivered orders per carrier, by days overdue at the end of June 2026.
SELECT
    carrier,
    CASE
        WHEN overdue > 30 THEN 'over_30'
        WHEN overdue > 7 THEN 'days_8_30'
        WHEN overdue > 0 THEN 'days_1_7'
        ELSE 'not_due'
    END AS bucket,
    count(*) AS open_orders,
    sum(order_value) AS open_value,
    min(order_date) AS oldest_order_date
FROM (SELECT DISTINCT *, DATE '2026-06-30' - promised_delivery_date AS overdue FROM ${load_shipments})
WHERE actual_delivery_date IS NULL
GROUP BY ALL
