-- The rows before and after cleaning, and the segment and weight that are filled in.
WITH kept AS ${drop_chrono_violations}
SELECT
    (SELECT count(*) FROM raw_shipments) AS rows_in,
    (SELECT count(*) FROM raw_shipments WHERE actual_delivery_date < order_date) AS rows_removed,
    (SELECT count(*) FROM kept) AS rows_out,
    (
        SELECT customer_segment FROM kept WHERE customer_segment IS NOT NULL
        GROUP BY customer_segment ORDER BY count(*) DESC, customer_segment LIMIT 1
    ) AS segment_fill,
    (SELECT median(weight_kg) FROM kept WHERE weight_kg <= 50000) AS median_weight_kg
