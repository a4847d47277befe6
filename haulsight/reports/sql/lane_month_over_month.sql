-- Each lane's months, joined to the calendar month before.
WITH months AS (
    SELECT
        origin_region,
        destination_region,
        date_trunc('month', order_date) AS start,
        count(*) AS total_orders,
        avg(actual_delivery_date - promised_delivery_date) AS avg_delay_days
    FROM ${drop_chrono_violations}
    GROUP BY ALL
)
SELECT
    this.origin_region,
    this.destination_region,
    strftime(this.start, '%Y-%m') AS order_month,
    this.total_orders,
    this.avg_delay_days,
    this.total_orders - earlier.total_orders AS orders_change,
    this.avg_delay_days - earlier.avg_delay_days AS delay_change
FROM months AS this
LEFT JOIN months AS earlier
    ON this.origin_region IS NOT DISTINCT FROM earlier.origin_region
    AND this.destination_region IS NOT DISTINCT FROM earlier.destination_region
    AND this.start = earlier.start + INTERVAL 1 MONTH
