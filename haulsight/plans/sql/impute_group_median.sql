-- Missing costs filled with the median of their mode and carrier, else of all orders, once extremes are gone.
SELECT * REPLACE (
    if(
        freight_cost IS NULL AND shipping_mode IS NOT NULL AND carrier IS NOT NULL,
        coalesce(median(freight_cost) OVER (PARTITION BY shipping_mode, carrier), median(freight_cost) OVER ()),
        freight_cost
    ) AS freight_cost
)
FROM ${replace_outliers_group_median}
