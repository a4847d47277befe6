-- The newest message of each order, unless it is a cancellation.
SELECT * FROM ${messages}
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
    AND change_type != 'cancelled'
