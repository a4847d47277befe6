-- Volume and mean delay per order month. Orders in transit add to the volume but have no delay.
SELECT
    date_format(order_month, 'yyyy-MM') AS order_month,
    sum(orders) AS total_orders,
    round(try_divide(sum(delay_sum), sum(delay_count)), 2) AS avg_delay_days
FROM order_totals
GROUP BY order_totals.order_month
