-- Each carrier's on-time rate on each lane against the lane's.
SELECT
    carrier,
    origin_region,
    destination_region,
    count(*) AS total_orders,
    round(avg(100 * on_time::INT)::DECIMAL(30, 8), 2)::DOUBLE AS on_time_percentage,
    round(avg(delay)::DECIMAL(30, 8), 2)::DOUBLE AS avg_delay_days,
    round(min(lane_rate)::DECIMAL(30, 8), 2)::DOUBLE AS lane_on_time_percentage,
    round((avg(100 * on_time::INT) - min(lane_rate))::DECIMAL(30, 8), 2)::DOUBLE AS gap_to_lane
FROM (
    SELECT *, avg(100 * on_time::INT) OVER (PARTITION BY origin_region, destination_region) AS lane_rate
    FROM ${deliveries}
)
GROUP BY ALL
