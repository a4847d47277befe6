-- The spellings that are not the most frequent one of their name.
SELECT *, first(value) OVER (PARTITION BY column_name, lower(trim(value)) ORDER BY row_count DESC, value) AS usual_value
FROM ${distinct_values}
QUALIFY value != usual_value
