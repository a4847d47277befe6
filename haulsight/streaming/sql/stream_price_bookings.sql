-- The different bookings and their summed prices per order date and carrier.
SELECT
    order_date,
    carrier,
    count(*) AS total_bookings,
    count(*) - count(price) AS unpriced_bookings,
    sum(price) AS committed_spend
FROM (SELECT DISTINCT * FROM ${priced_bookings})
GROUP BY ALL
