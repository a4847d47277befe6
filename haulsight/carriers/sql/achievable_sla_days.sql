-- The transit time of the first delivery beyond the fastest 85% of each mode and lane.
SELECT groups.*, sla_days, achievable_days - sla_days AS shortfall_days
FROM (
    SELECT
        shipping_mode,
        origin_region,
        destination_region,
        count(*) AS total_orders,
        list(transit ORDER BY transit)[85 * count(*) // 100 + 1]::INT AS achievable_days
    FROM ${deliveries}
    GROUP BY ALL
) AS groups
LEFT JOIN service_levels USING (shipping_mode)
