-- Every lane in use with its orders and distance.
SELECT
    origin_region,
    destination_region,
    count(*) AS total_orders,
    coalesce(distance_km, 1000) AS distance_km,
    coalesce(source, 'default') AS source
FROM raw_shipments LEFT JOIN ${known_distances} USING (origin_region, destination_region)
GROUP BY ALL
