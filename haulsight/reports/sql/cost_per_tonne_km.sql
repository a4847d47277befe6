-- Each carrier's price per tonne-kilometre in each mode, and relative to the mode's.
WITH totals AS (
    SELECT
        shipping_mode,
        carrier,
        count(*) AS total_orders,
        sum(freight_cost) AS total_cost,
        sum(coalesce(distance_km, 1000) * weight_kg) / 1000 AS tonne_km
    FROM ${clean_shipments} LEFT JOIN ${known_distances} USING (origin_region, destination_region)
    WHERE freight_cost IS NOT NULL AND weight_kg > 0
    GROUP BY ALL
)
SELECT
    *,
    total_cost / nullif(tonne_km, 0) AS cost_per_tonne_km,
    cost_per_tonne_km / nullif(sum(total_cost) OVER whole / nullif(sum(tonne_km) OVER whole, 0), 0) AS price_index
FROM totals
WINDOW whole AS (PARTITION BY shipping_mode)
