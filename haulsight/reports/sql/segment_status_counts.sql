-- Late and on-time deliveries of the four main segments.
SELECT *
FROM (VALUES ('Manufacturing', 1), ('Retail', 2), ('Automotive', 3), ('Pharma', 4)) AS main(customer_segment, position)
LEFT JOIN (
    SELECT
        customer_segment,
        count(*) FILTER (actual_delivery_date > promised_delivery_date) AS late_orders,
        count(*) FILTER (actual_delivery_date <= promised_delivery_date) AS on_time_orders
    FROM ${clean_shipments}
    GROUP BY ALL
    HAVING count(actual_delivery_date) > 0
) USING (customer_segment)
