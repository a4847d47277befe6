-- Each carrier's volume, spend, on-time rank and lanes.
WITH orders AS (
    SELECT
        *,
        (origin_region, destination_region) AS lane,
        100 * (actual_delivery_date <= promised_delivery_date)::INT AS score,
        avg(score) OVER (PARTITION BY carrier, origin_region, destination_region) AS lane_score
    FROM ${clean_shipments}
)
SELECT
    carrier,
    count(*) AS total_orders,
    count(*) - count(score) AS in_transit,
    sum(freight_cost) AS total_spend,
    sum(score) / count(score) AS on_time_percentage,
    if(count(score) > 0, rank() OVER (ORDER BY sum(score) / count(score) DESC), NULL) AS otd_rank,
    count(DISTINCT lane) FILTER (lane_score IS NOT NULL) AS lanes_served,
    count(DISTINCT lane) FILTER (lane_score > 85) AS lanes_on_target,
    count(DISTINCT lane) FILTER (lane_score < 80) AS lanes_in_warning
FROM orders
GROUP BY carrier
