-- Each carrier's distance from the best rounded on-time rate.
SELECT
    carrier,
    total_orders,
    on_time_percentage,
    round(max(on_time_percentage) OVER () - on_time_percentage, 2) AS gap_to_leader
FROM ${otd_by_carrier}
