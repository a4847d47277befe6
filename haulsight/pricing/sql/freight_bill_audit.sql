-- The different orders with a real bill more than 10% off the rate card.
WITH repriced AS (
    SELECT
        *,
        abs(freight_cost) AS billed_cost,
        coalesce(distance_km, 1000) AS km,
        if(
            shipping_mode = 'Same Day',
            coalesce(surcharge, 0) + km * base_rate + weight_kg * weight_rate,
            km * (base_rate + weight_kg * weight_rate)
        ) AS rated_cost,
        if(
            shipping_mode = 'Same Day' AND order_value IS NOT NULL,
            greatest(least(rated_cost, 0.82 * order_value), 0.18 * order_value),
            rated_cost
        ) AS expected_cost
    FROM ${drop_chrono_violations}
    JOIN rate_cards USING (shipping_mode)
    LEFT JOIN ${known_distances} USING (origin_region, destination_region)
    WHERE abs(freight_cost) <= 1000000 AND weight_kg <= 50000
)
SELECT DISTINCT
    order_id,
    carrier,
    shipping_mode,
    billed_cost,
    expected_cost,
    100 * (billed_cost - expected_cost) / expected_cost AS deviation_pct
FROM repriced
WHERE expected_cost > 0 AND abs(deviation_pct) > 10
