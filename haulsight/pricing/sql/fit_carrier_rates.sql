-- The least-squares rates, as a regression of cost per km on weight in which a bill weighs its squared distance.
WITH bills AS (
    SELECT
        shipping_mode,
        carrier,
        weight_kg,
        coalesce(distance_km, 1000)::DOUBLE AS km,
        freight_cost,
        sum(km * km * weight_kg) OVER pair / sum(km * km) OVER pair AS mean_kg
    FROM (SELECT DISTINCT * FROM ${fix_negative_values})
    LEFT JOIN ${known_distances} USING (origin_region, destination_region)
    WHERE carrier IS NOT NULL AND shipping_mode != 'Same Day'
        AND weight_kg > 0 AND weight_kg <= 50000 AND freight_cost > 0 AND freight_cost <= 1000000
    WINDOW pair AS (PARTITION BY shipping_mode, carrier)
),
fits AS (
    SELECT
        shipping_mode,
        carrier,
        count(*) AS total_orders,
        sum(km * freight_cost * (weight_kg - mean_kg)) / sum((km * (weight_kg - mean_kg)) ^ 2) AS slope,
        sum(km * freight_cost) / sum(km * km) - slope * min(mean_kg) AS intercept
    FROM bills
    GROUP BY shipping_mode, carrier
    HAVING count(*) >= 30 AND count(DISTINCT weight_kg) >= 2
)
SELECT
    shipping_mode,
    carrier,
    total_orders,
    intercept AS fitted_base_rate,
    slope AS fitted_weight_rate,
    base_rate AS card_base_rate,
    weight_rate AS card_weight_rate
FROM fits LEFT JOIN rate_cards USING (shipping_mode)
