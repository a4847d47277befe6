-- The raw orders that are in transit or were delivered on or after their order date.
SELECT * FROM ${load_shipments} WHERE actual_delivery_date IS NULL OR actual_delivery_date >= order_date
