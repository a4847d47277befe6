-- Each carrier's monthly mean delay, and the mean of its last three.
SELECT
    carrier,
    order_month,
    round(avg(delay)::DECIMAL(30, 8), 2)::DOUBLE AS monthly_avg_delay,
    round((avg(avg(delay)) OVER last_three)::DECIMAL(30, 8), 2)::DOUBLE AS rolling_3m_avg_delay
FROM ${deliveries}
GROUP BY carrier, order_month
WINDOW last_three AS (PARTITION BY carrier ORDER BY order_month ROWS 2 PRECEDING)
