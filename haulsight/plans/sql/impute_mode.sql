-- Missing segments filled with the most frequent one.
SELECT * REPLACE (coalesce(customer_segment, (SELECT segment_fill FROM ${cleaning_audit})) AS customer_segment)
FROM ${drop_chrono_violations}
