-- Volume and mean delay per order month.
SELECT
    strftime(order_date, '%Y-%m') AS order_month,
    count(*) AS total_orders,
    round(avg(actual_delivery_date - promised_delivery_date)::DECIMAL(30, 8), 2)::DOUBLE AS avg_delay_days
FROM ${drop_chrono_violations}
GROUP BY ALL
