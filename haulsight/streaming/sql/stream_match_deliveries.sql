-- Each booking with the deliveries of its order in the following 720 hours.
WITH messages AS ${messages}
SELECT
    booked.update_id AS booked_update_id,
    delivered.update_id AS delivered_update_id,
    order_id,
    delivered.carrier,
    date_diff('microsecond', booked.changed_at, delivered.changed_at) / 3600e6 AS cycle_hours,
    delivered.actual_delivery_date <= booked.promised_delivery_date AS on_time
FROM messages AS booked JOIN messages AS delivered USING (order_id)
WHERE booked.change_type = 'booked'
    AND delivered.change_type = 'delivered'
    AND delivered.changed_at BETWEEN booked.changed_at AND booked.changed_at + INTERVAL 720 HOUR
