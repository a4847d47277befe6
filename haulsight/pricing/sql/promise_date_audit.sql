-- The different orders whose promise is not the standard one.
SELECT DISTINCT
    order_id,
    shipping_mode,
    order_date + sla_days AS standard_date,
    (promised_delivery_date - standard_date)::INT AS extra_days,
    actual_delivery_date <= promised_delivery_date AS on_time_as_promised,
    actual_delivery_date <= standard_date AS on_time_by_standard
FROM ${drop_chrono_violations} LEFT JOIN service_levels USING (shipping_mode)
WHERE promised_delivery_date IS DISTINCT FROM standard_date
