-- The valid depot lines as typed orders.
SELECT * EXCLUDE (line_no) FROM ${depot_orders}
