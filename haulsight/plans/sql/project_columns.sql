-- The raw orders with two durations in place of their delivery dates.
SELECT
    * EXCLUDE (promised_delivery_date, actual_delivery_date),
    (actual_delivery_date - order_date)::INT AS transit_days,
    (actual_delivery_date - promised_delivery_date)::INT AS delay_days
FROM ${load_shipments}
