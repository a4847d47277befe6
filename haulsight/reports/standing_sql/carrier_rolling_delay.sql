-- Each carrier's mean delay per month, and the plain mean of its last three months with deliveries.
-- Rounding to eight decimals first removes the noise of floating-point sums from exact halves.
WITH months AS (
    SELECT
        carrier,
        order_month AS month,
        try_divide(sum(delay_sum), sum(delay_count)) AS delay
    FROM order_totals
    WHERE delivered
    GROUP BY ALL
)
SELECT
    carrier,
    date_format(month, 'yyyy-MM') AS order_month,
    round(delay, 2) AS monthly_avg_delay,
    round(round(avg(delay) OVER last_three, 8), 2) AS rolling_3m_avg_delay
FROM months
WINDOW last_three AS (PARTITION BY carrier ORDER BY month ROWS 2 PRECEDING)
