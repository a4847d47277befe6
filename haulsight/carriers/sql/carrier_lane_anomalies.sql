-- Carriers whose on-time rate on a lane is at least four standard errors below the other carriers' there.
WITH known AS (SELECT * FROM ${deliveries} WHERE carrier IS NOT NULL),
lanes AS (SELECT origin_region, destination_region, count(*) AS n, avg(on_time::INT) AS p FROM known GROUP BY ALL),
pairs AS (
    SELECT carrier, origin_region, destination_region, count(*) AS own_n, avg(on_time::INT) AS own_p
    FROM known
    GROUP BY ALL
)
SELECT
    carrier,
    origin_region,
    destination_region,
    own_n AS total_orders,
    100 * own_p AS on_time_percentage,
    100 * (n * p - own_n * own_p) / (n - own_n) AS others_percentage,
    (others_percentage / 100 - own_p) * own_n AS excess_late_orders,
    (others_percentage / 100 - own_p) / sqrt(nullif(p * (1 - p), 0) * (1 / own_n + 1 / (n - own_n))) AS z_score
FROM pairs JOIN lanes USING (origin_region, destination_region)
WHERE own_n >= 20 AND n - own_n >= 20 AND z_score >= 4
