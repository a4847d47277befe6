-- Each segment's orders by shipping mode.
SELECT
    customer_segment,
    shipping_mode,
    count(*) AS total_orders,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY customer_segment) AS segment_share_pct
FROM ${clean_shipments}
GROUP BY customer_segment, shipping_mode
