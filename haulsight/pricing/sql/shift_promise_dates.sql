-- Each booking once, with its promise before and after the shift.
SELECT DISTINCT
    booking_no,
    promised_delivery_date,
    promised_delivery_date + coalesce(shift_days, 0) AS rescheduled_date,
    rescheduled_date < order_date AS before_order
FROM ${promise_date}
