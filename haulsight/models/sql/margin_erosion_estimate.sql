-- Each segment's expedited spend, and its premium over Standard, against its gross margin.
WITH orders AS (
    SELECT
        *,
        shipping_mode IN ('Same Day', 'Express') AS expedited,
        if(shipping_mode = 'Standard', freight_cost, NULL) AS standard_cost,
        if(shipping_mode = 'Standard', weight_kg, NULL) AS standard_kg,
        coalesce(
            sum(standard_cost) OVER lane / sum(standard_kg) OVER lane,
            sum(standard_cost) OVER () / sum(standard_kg) OVER ()
        ) AS standard_per_kg
    FROM (SELECT DISTINCT * FROM ${clean_shipments})
    WHERE order_value > 0 AND weight_kg > 0 AND freight_cost IS NOT NULL
    WINDOW lane AS (PARTITION BY origin_region, destination_region)
)
SELECT
    customer_segment,
    count(*) AS total_orders,
    count(*) FILTER (expedited) AS expedited_orders,
    sum(order_value) AS order_value,
    sum(if(expedited, freight_cost, 0)) AS expedited_cost,
    sum(if(expedited, freight_cost, 0) - if(expedited, weight_kg, 0) * standard_per_kg) AS expedited_premium,
    gross_margin_pct,
    sum(orders.order_value) * gross_margin_pct / 100 AS gross_margin,
    100 * expedited_cost / nullif(gross_margin, 0) AS margin_consumed_pct,
    100 * expedited_premium / nullif(gross_margin, 0) AS margin_avoidable_pct
FROM orders LEFT JOIN segment_margins USING (customer_segment)
GROUP BY customer_segment, gross_margin_pct
