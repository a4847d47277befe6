-- Every depot line but blanks and headers, with its fields and, if it is invalid, its first fault.
WITH header AS (
    SELECT [
        'order_id', 'order_date', 'shipping_mode', 'carrier', 'origin_region', 'destination_region', 'order_value',
        'weight_kg', 'customer_segment', 'promised_delivery_date', 'actual_delivery_date', 'freight_cost'
    ] AS names
),
split AS (
    SELECT
        *,
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1) AS pieces,
        [nullif(if(piece LIKE '"%', replace(piece[2:-2], '""', '"'), piece), '') FOR piece IN pieces] AS fields
    FROM export_lines, header
    WHERE line_text NOT IN ('', array_to_string(names, ','))
),
faults AS (
    SELECT
        *,
        len(pieces) != 12 OR array_to_string(pieces, ',') != line_text AS bad_shape,
        [place FOR place IN [1, 2, 10] IF fields[place] IS NULL][1] AS missing_value,
        [
            place FOR place IN [2, 10, 11]
            IF NOT regexp_full_match(fields[place], '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                OR fields[place] < '0001'
                OR (fields[place] IS NOT NULL AND try_cast(fields[place][:10] AS DATE) IS NULL)
        ][1] AS bad_date,
        [place FOR place IN [7, 8, 12] IF NOT regexp_full_match(fields[place], '-?\d+(\.\d+)?|NaN')][1] AS bad_number
    FROM split
)
SELECT
    file_name,
    line_no,
    CASE
        WHEN bad_shape THEN 'bad_shape'
        WHEN missing_value IS NOT NULL THEN 'missing_value'
        WHEN bad_date IS NOT NULL THEN 'bad_date'
        WHEN bad_number IS NOT NULL THEN 'bad_number'
    END AS reason,
    if(bad_shape, NULL, names[coalesce(missing_value, bad_date, bad_number)]) AS bad_column,
    line_text,
    fields
FROM faults
