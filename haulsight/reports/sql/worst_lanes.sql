-- The first five of all lanes ranked by their unrounded mean delay.
SELECT
    origin_region,
    destination_region,
    round(avg(delay)::DECIMAL(30, 8), 2)::DOUBLE AS avg_delay_days,
    count(*) AS total_orders,
    rank() OVER (ORDER BY sum(delay) / count(*) DESC) AS delay_rank
FROM ${deliveries}
GROUP BY origin_region, destination_region
ORDER BY delay_rank, origin_region, destination_region
LIMIT 5
