-- The orders without messages, and the others as their newest message states them.
SELECT DISTINCT *, NULL::BIGINT AS last_update_id FROM ${load_shipments} ANTI JOIN shipment_updates USING (order_id)
UNION ALL
SELECT * EXCLUDE (update_id, change_type, changed_at, received_at, remark), update_id FROM ${live_messages}
