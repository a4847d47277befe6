-- The feed's timestamps as days.
SELECT update_id, order_id, changed_at::DATE AS changed_at, received_at::DATE AS received_at FROM shipment_updates
