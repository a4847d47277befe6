-- The open orders promised for a day before the newest change in the feed.
SELECT
    order_id,
    carrier,
    promised_delivery_date,
    ((SELECT max(changed_at)::DATE FROM shipment_updates) - promised_delivery_date)::INT AS days_overdue
FROM ${live_messages}
WHERE actual_delivery_date IS NULL AND promised_delivery_date < (SELECT max(changed_at)::DATE FROM shipment_updates)
