-- Each carrier's mean bill, and the mean of its orders' cost-to-value ratios.
-- Rounding to eight decimals first removes the noise of floating-point sums from exact halves.
SELECT
    carrier,
    round(round(try_divide(sum(cost_pct_sum), sum(cost_pct_count)), 8), 2) AS avg_freight_cost_pct,
    round(round(try_divide(sum(cost_sum), sum(cost_count)), 8), 2) AS avg_freight_cost_inr
FROM order_totals
GROUP BY ALL
