-- Extreme costs replaced by the median valid cost of their mode and carrier, else of all orders.
SELECT * EXCLUDE (valid) REPLACE (
    if(
        freight_cost > 1000000 AND shipping_mode IS NOT NULL AND carrier IS NOT NULL,
        coalesce(median(valid) OVER (PARTITION BY shipping_mode, carrier), median(valid) OVER ()),
        freight_cost
    ) AS freight_cost
)
FROM (SELECT *, if(freight_cost <= 1000000, freight_cost, NULL) AS valid FROM ${fix_negative_values})
