-- The last valid line of each order that head office does not have.
SELECT * EXCLUDE (file_name, line_no), file_name
FROM ${depot_orders} ANTI JOIN raw_shipments USING (order_id)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_name DESC, line_no DESC) = 1
