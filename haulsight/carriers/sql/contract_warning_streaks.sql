-- Runs of warning months, numbered by counting the months that do not follow one.
WITH warnings AS (
    SELECT
        carrier,
        origin_region,
        destination_region,
        order_month,
        count(*) AS orders,
        count(*) FILTER (on_time) AS on_time,
        lag(month_no) OVER pair IS DISTINCT FROM month_no - 1 AS starts_run
    FROM ${deliveries}
    GROUP BY carrier, origin_region, destination_region, order_month, month_no
    HAVING avg(100 * (delay <= 0)::INT) < 80
    WINDOW pair AS (PARTITION BY carrier, origin_region, destination_region ORDER BY month_no)
),
runs AS (
    SELECT
        *,
        sum(starts_run::INT) OVER (PARTITION BY carrier, origin_region, destination_region ORDER BY order_month) AS run
    FROM warnings
)
SELECT
    carrier,
    origin_region,
    destination_region,
    min(order_month) AS first_month,
    max(order_month) AS last_month,
    count(*) AS months,
    sum(orders)::BIGINT AS total_orders,
    sum(on_time)::BIGINT AS on_time_orders
FROM runs
GROUP BY carrier, origin_region, destination_region, run
HAVING count(*) >= 2
