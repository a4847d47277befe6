-- Each booking number as an order id of at least seven digits.
SELECT booking_no, printf('FGT-%07d', booking_no) AS order_id FROM bookings
