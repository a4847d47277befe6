-- Every order tested against every day of the review year.
SELECT
    carrier,
    report_date,
    count(*) FILTER (is_open) AS open_orders,
    count(*) FILTER (is_open AND promised_delivery_date < report_date) AS overdue_orders
FROM (
    SELECT *, order_date <= report_date AND coalesce(actual_delivery_date > report_date, true) AS is_open
    FROM (
        SELECT *, DATE '2025-07-01' + unnest(range(365))::INT AS report_date
        FROM (SELECT DISTINCT * FROM ${drop_chrono_violations})
    )
)
GROUP BY ALL
