-- The orders after all six cleaning rules. The rules for costs, segments and weights do not affect each other.
SELECT orders.* REPLACE (
    coalesce(customer_segment, segment_fill) AS customer_segment,
    if(weight_kg > 50000, median_weight_kg, weight_kg) AS weight_kg
)
FROM ${impute_group_median} AS orders, ${cleaning_audit}
