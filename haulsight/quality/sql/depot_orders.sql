-- The valid depot lines as typed orders, with their place.
SELECT
    file_name,
    line_no,
    fields[1] AS order_id,
    try_cast(fields[2][:10] AS DATE) AS order_date,
    fields[3] AS shipping_mode,
    fields[4] AS carrier,
    fields[5] AS origin_region,
    fields[6] AS destination_region,
    try_cast(nullif(fields[7], 'NaN') AS DOUBLE) AS order_value,
    try_cast(nullif(fields[8], 'NaN') AS DOUBLE) AS weight_kg,
    fields[9] AS customer_segment,
    try_cast(fields[10][:10] AS DATE) AS promised_delivery_date,
    try_cast(fields[11][:10] AS DATE) AS actual_delivery_date,
    try_cast(nullif(fields[12], 'NaN') AS DOUBLE) AS freight_cost
FROM ${checked_lines}
WHERE reason IS NULL
