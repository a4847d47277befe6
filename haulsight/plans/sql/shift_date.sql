-- Each booking's promise moved by the days asked for.
SELECT booking_no, promised_delivery_date + coalesce(shift_days, 0) AS requested_date FROM ${promise_date}
