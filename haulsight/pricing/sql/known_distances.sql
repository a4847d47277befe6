-- The distance of every lane that does not rest on the default of 1000 km.
SELECT DISTINCT ON (origin_region, destination_region) origin_region, destination_region, distance_km, source
FROM (
    SELECT origin_region, origin_region AS destination_region, 50 AS distance_km, 'same_region' AS source, 1 AS choice
    FROM (SELECT origin_region FROM raw_shipments UNION SELECT origin_region FROM bookings)
    UNION ALL SELECT origin_region, destination_region, distance_km, 'listed', 2 FROM lane_distances
    UNION ALL SELECT destination_region, origin_region, distance_km, 'reversed', 3 FROM lane_distances
)
ORDER BY choice
