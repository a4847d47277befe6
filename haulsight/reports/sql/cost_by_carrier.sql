-- The mean cost ratio and bill per carrier.
SELECT
    carrier,
    round(avg(100 * freight_cost / nullif(order_value, 0))::DECIMAL(30, 8), 2)::DOUBLE AS avg_freight_cost_pct,
    round(avg(freight_cost)::DECIMAL(30, 8), 2)::DOUBLE AS avg_freight_cost_inr
FROM ${clean_shipments}
GROUP BY ALL
