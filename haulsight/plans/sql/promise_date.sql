-- Each booking's order date plus the days of its service level.
SELECT booking_no, order_date, shipping_mode, shift_days, order_date + sla_days AS promised_delivery_date
FROM bookings LEFT JOIN service_levels USING (shipping_mode)
