-- Per mode and carrier, how its bills divide and what would replace an extreme or a missing one.
WITH unsigned AS ${fix_negative_values},
repaired AS ${replace_outliers_group_median}
SELECT
    groups.*,
    coalesce(group_median, (SELECT median(freight_cost) FROM unsigned WHERE freight_cost <= 1000000))
        AS extreme_replacement,
    coalesce(repaired_median, (SELECT median(freight_cost) FROM repaired)) AS missing_replacement
FROM (
    SELECT
        shipping_mode,
        carrier,
        count(*) FILTER (freight_cost <= 1000000) AS valid_costs,
        count(*) FILTER (freight_cost > 1000000) AS extreme_costs,
        count(*) FILTER (freight_cost IS NULL) AS missing_costs,
        median(freight_cost) FILTER (freight_cost <= 1000000) AS group_median
    FROM unsigned
    GROUP BY ALL
) AS groups
JOIN (SELECT shipping_mode, carrier, median(freight_cost) AS repaired_median FROM repaired GROUP BY ALL)
    USING (shipping_mode, carrier)
