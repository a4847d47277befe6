-- Carrier-lane pairs by late deliveries, with the running share.
SELECT
    *,
    row_number() OVER worst_first AS position,
    100 * sum(late_orders) OVER worst_first / sum(late_orders) OVER () AS cumulative_pct
FROM (
    SELECT carrier, origin_region, destination_region, count(*) AS late_orders, sum(delay)::BIGINT AS late_days
    FROM ${deliveries}
    WHERE NOT on_time
    GROUP BY ALL
)
WINDOW worst_first AS (ORDER BY late_orders DESC, carrier, origin_region, destination_region)
