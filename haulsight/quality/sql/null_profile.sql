-- The nulls of each column before and after cleaning.
WITH stages AS (
    SELECT 'raw' AS stage, count(*) AS row_count, count(COLUMNS(*)) FROM ${load_shipments}
    UNION ALL
    SELECT 'cleaned', count(*), count(COLUMNS(*)) FROM ${clean_shipments}
)
SELECT stage, column_name, row_count - filled AS null_count, row_count
FROM (UNPIVOT stages ON COLUMNS(* EXCLUDE (stage, row_count)) INTO NAME column_name VALUE filled)
