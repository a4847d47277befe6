-- Over-limit Same Day orders repriced as Standard, per segment and month.
SELECT
    customer_segment,
    strftime(order_date, '%Y-%m') AS order_month,
    count(*) AS total_orders,
    sum(freight_cost) AS same_day_cost,
    sum(coalesce(distance_km, 1000) * (base_rate + weight_kg * weight_rate)) AS standard_cost,
    same_day_cost - standard_cost AS savings
FROM ${clean_shipments} AS orders
LEFT JOIN ${known_distances} USING (origin_region, destination_region)
LEFT JOIN rate_cards ON rate_cards.shipping_mode = 'Standard'
WHERE orders.shipping_mode = 'Same Day'
    AND weight_kg IS NOT NULL
    AND 10 * freight_cost::DECIMAL(30, 6) > order_value::DECIMAL(30, 6)
GROUP BY customer_segment, order_month
