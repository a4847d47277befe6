-- The gain from moving half of the volume of each lane's worst carrier to its best.
WITH rates AS (
    SELECT origin_region, destination_region, carrier, count(*) AS orders, 100 * sum(on_time::INT) / count(*) AS rate
    FROM ${deliveries}
    WHERE carrier IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 5
),
worst AS (SELECT DISTINCT ON (origin_region, destination_region) * FROM rates ORDER BY rate, orders DESC, carrier),
best AS (SELECT DISTINCT ON (origin_region, destination_region) * FROM rates ORDER BY rate DESC, orders DESC, carrier)
SELECT
    origin_region,
    destination_region,
    worst.carrier AS from_carrier,
    best.carrier AS to_carrier,
    worst.rate AS from_percentage,
    best.rate AS to_percentage,
    worst.orders // 2 AS orders_moved,
    orders_moved * (best.rate - worst.rate) / 100 AS on_time_gain
FROM worst JOIN best USING (origin_region, destination_region)
WHERE worst.rate < 80 AND best.rate > worst.rate
