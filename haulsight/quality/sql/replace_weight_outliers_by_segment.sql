-- Impossible weights replaced by the median of their filled segment, else of all orders.
SELECT
    order_id,
    customer_segment,
    if(
        weight_kg > 50000 AND customer_segment IS NOT NULL,
        coalesce(median(valid) OVER (PARTITION BY customer_segment), median(valid) OVER ()),
        weight_kg
    ) AS weight_kg,
    coalesce(orders.weight_kg > 50000, false) AS was_outlier
FROM (SELECT *, if(weight_kg <= 50000, weight_kg, NULL) AS valid FROM ${impute_mode}) AS orders
