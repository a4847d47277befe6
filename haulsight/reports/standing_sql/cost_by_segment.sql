-- What freight costs each customer segment, in rupees and relative to the value of its orders.
-- Rounding to eight decimals first removes the noise of floating-point sums from exact halves.
SELECT
    customer_segment,
    round(round(try_divide(sum(cost_pct_sum), sum(cost_pct_count)), 8), 2) AS avg_freight_cost_pct,
    round(round(try_divide(sum(cost_sum), sum(cost_count)), 8), 2) AS avg_freight_cost_inr,
    round(round(try_divide(sum(value_sum), sum(value_count)), 8), 2) AS avg_order_value_inr,
    sum(orders) AS total_orders
FROM order_totals
GROUP BY ALL
