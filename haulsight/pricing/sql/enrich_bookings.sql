-- Each booking once, with its id, promise, distance and costs.
SELECT DISTINCT
    booking_no,
    printf('FGT-%07d', booking_no) AS order_id,
    order_date + sla_days AS promised_delivery_date,
    distance_km,
    round(rated_cost::DECIMAL(30, 8), 2)::DOUBLE AS rated_cost,
    round(price::DECIMAL(30, 8), 2)::DOUBLE AS freight_cost
FROM ${priced_bookings} LEFT JOIN service_levels USING (shipping_mode)
