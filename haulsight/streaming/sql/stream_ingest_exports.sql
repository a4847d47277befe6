-- What became of the lines of each depot file.
SELECT
    file_name,
    count(loaded.line_no) AS loaded_lines,
    count(quarantined.line_no) AS quarantined_lines,
    min(order_date) AS first_order_date,
    max(order_date) AS last_order_date
FROM export_lines
LEFT JOIN ${depot_orders} AS loaded USING (file_name, line_no)
LEFT JOIN ${quarantine_export_lines} AS quarantined USING (file_name, line_no)
GROUP BY ALL
