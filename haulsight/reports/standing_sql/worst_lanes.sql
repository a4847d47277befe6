-- The five lanes with the highest mean delay. Every lane that outranks one of the five is among them,
-- so the ranks can be taken after the cut and the other lanes are never sorted.
WITH worst AS (
    SELECT
        origin_region,
        destination_region,
        try_divide(sum(delay_sum), sum(delay_count)) AS delay,
        sum(orders) AS total_orders
    FROM order_totals
    WHERE delivered
    GROUP BY ALL
    ORDER BY delay DESC, origin_region NULLS LAST, destination_region NULLS LAST
    LIMIT 5
)
SELECT
    origin_region,
    destination_region,
    round(delay, 2) AS avg_delay_days,
    total_orders,
    bigint(rank() OVER (ORDER BY delay DESC)) AS delay_rank
FROM worst
