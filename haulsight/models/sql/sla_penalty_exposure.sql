-- What the late orders owe by the terms of their mode, per lane and promised quarter.
WITH clauses AS (
    SELECT lower(trim(shipping_mode, ' ')) AS mode, daily_penalty_pct, max_penalty_pct FROM penalty_terms
    QUALIFY row_number() OVER (PARTITION BY mode ORDER BY shipping_mode) = 1
)
SELECT
    origin_region,
    destination_region,
    printf('%04d-Q%d', year(promised_delivery_date), quarter(promised_delivery_date)) AS quarter,
    count(*) AS late_orders,
    sum(delay)::BIGINT AS late_days,
    count(*) FILTER (delay * daily_penalty_pct > max_penalty_pct) AS capped_orders,
    count(*) FILTER (order_value IS NULL OR order_value <= 0) AS unvalued_orders,
    count(*) FILTER (mode IS NULL) AS orders_without_terms,
    sum(greatest(order_value, 0)) AS late_order_value,
    sum(greatest(order_value, 0) * coalesce(least(delay * daily_penalty_pct, max_penalty_pct), 0)) / 100 AS penalty
FROM (SELECT DISTINCT * FROM ${deliveries}) LEFT JOIN clauses ON mode = lower(trim(shipping_mode, ' '))
WHERE NOT on_time
GROUP BY ALL
