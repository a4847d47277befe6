-- Every version of each order with its period of validity.
SELECT
    order_id,
    (row_number() OVER in_order)::INT AS version_no,
    update_id,
    change_type,
    changed_at AS valid_from,
    lead(changed_at) OVER in_order AS valid_to,
    row_number() OVER in_order = count(*) OVER (PARTITION BY order_id) AND change_type != 'cancelled' AS is_current,
    carrier,
    actual_delivery_date,
    freight_cost
FROM (SELECT DISTINCT *, 'initial' AS change_type FROM ${load_shipments} UNION ALL BY NAME SELECT * FROM ${messages})
WINDOW in_order AS (PARTITION BY order_id ORDER BY changed_at NULLS FIRST, update_id)
