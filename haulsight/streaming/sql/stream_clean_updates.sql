-- Each message with possible dates, repaired with the statistics of the raw orders.
SELECT
    update_id,
    order_id,
    coalesce(customer_segment, (SELECT segment_fill FROM ${cleaning_audit})) AS customer_segment,
    if(weight_kg > 50000, (SELECT median_weight_kg FROM ${cleaning_audit}), weight_kg) AS weight_kg,
    if(
        abs(freight_cost) <= 1000000 OR shipping_mode IS NULL OR carrier IS NULL,
        abs(freight_cost),
        coalesce(group_median, (SELECT median(freight_cost) FROM ${fix_negative_values} WHERE freight_cost <= 1000000))
    ) AS freight_cost
FROM ${messages} LEFT JOIN ${fit_cost_medians} USING (shipping_mode, carrier)
WHERE actual_delivery_date IS NULL OR actual_delivery_date >= order_date
