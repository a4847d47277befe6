-- Each booking's cost by the rate card.
SELECT booking_no, shipping_mode, distance_km, rated_cost FROM ${priced_bookings}
