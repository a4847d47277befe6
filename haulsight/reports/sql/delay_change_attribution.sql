-- Each lane's part in the change of the mean delay from the orders before 2026 to the later ones.
WITH lanes AS (
    SELECT
        origin_region,
        destination_region,
        count(*) FILTER (order_date < '2026-01-01') AS orders_before,
        count(*) FILTER (order_date >= '2026-01-01') AS orders_after,
        avg(delay) FILTER (order_date < '2026-01-01') AS delay_before,
        avg(delay) FILTER (order_date >= '2026-01-01') AS delay_after
    FROM ${deliveries}
    GROUP BY ALL
),
shares AS (
    SELECT
        *,
        orders_before / nullif(sum(orders_before) OVER (), 0) AS share_before,
        orders_after / nullif(sum(orders_after) OVER (), 0) AS share_after,
        (SELECT avg(delay) FROM ${deliveries} WHERE order_date < '2026-01-01') AS usual
    FROM lanes
)
SELECT
    * EXCLUDE (share_before, share_after, usual),
    share_after * coalesce(delay_after - usual, 0) - share_before * coalesce(delay_before - usual, 0)
        AS contribution_days,
    if(share_before IS NULL, NULL, share_after * coalesce(delay_after - delay_before, 0)) AS service_days,
    contribution_days - service_days AS mix_days
FROM shares
