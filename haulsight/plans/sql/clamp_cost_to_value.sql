-- Each booking's cost before and after the Same Day limits.
SELECT booking_no, shipping_mode, order_value, rated_cost, price FROM ${priced_bookings}
