-- The scorecard of the merged orders next to the one from before the feed, both computed in full.
WITH stages AS (
    SELECT DISTINCT *, false AS merged FROM ${load_shipments}
    UNION ALL BY NAME
    SELECT *, true AS merged FROM ${merge_shipment_updates}
),
cells AS (
    SELECT
        merged,
        strftime(order_date, '%Y-%m') AS order_month,
        carrier,
        origin_region,
        destination_region,
        count(*) AS total_orders,
        count(*) FILTER (actual_delivery_date <= promised_delivery_date) AS on_time_orders,
        round((100 * on_time_orders / total_orders)::DECIMAL(30, 8), 2)::DOUBLE AS on_time_percentage,
        CASE
            WHEN 100 * on_time_orders / total_orders > 85 THEN 'on_target'
            WHEN 100 * on_time_orders / total_orders < 80 THEN 'warning'
            ELSE 'below_target'
        END AS status
    FROM stages
    WHERE actual_delivery_date >= order_date
    GROUP BY merged, order_month, carrier, origin_region, destination_region
)
SELECT
    * EXCLUDE (merged),
    lag(status) OVER cell AS previous_status,
    lag((total_orders, on_time_orders)) OVER cell IS DISTINCT FROM (total_orders, on_time_orders) AS restated
FROM cells
WINDOW cell AS (PARTITION BY order_month, carrier, origin_region, destination_region ORDER BY merged)
QUALIFY merged
