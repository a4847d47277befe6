-- Every booking row with its distance, and its unrounded cost before and after the Same Day limits.
SELECT
    booked.*,
    coalesce(known.distance_km, 1000) AS distance_km,
    if(
        shipping_mode = 'Same Day',
        coalesce(surcharge, 0) + coalesce(known.distance_km, 1000) * base_rate + weight_kg * weight_rate,
        coalesce(known.distance_km, 1000) * (base_rate + weight_kg * weight_rate)
    ) AS rated_cost,
    if(
        shipping_mode = 'Same Day' AND rated_cost IS NOT NULL AND order_value IS NOT NULL,
        greatest(least(rated_cost, 0.82 * order_value), 0.18 * order_value),
        rated_cost
    ) AS price
FROM (
    SELECT * REPLACE (
        if(order_value::VARCHAR LIKE '%nan', NULL, order_value) AS order_value,
        if(weight_kg::VARCHAR LIKE '%nan', NULL, weight_kg) AS weight_kg
    )
    FROM bookings
) AS booked
LEFT JOIN ${known_distances} AS known USING (origin_region, destination_region)
LEFT JOIN rate_cards USING (shipping_mode)
