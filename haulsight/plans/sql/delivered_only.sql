-- The raw orders that were delivered on or after their order date.
SELECT * FROM ${load_shipments} WHERE actual_delivery_date >= order_date
