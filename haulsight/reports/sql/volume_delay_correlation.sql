-- The correlation of monthly volume and mean delay.
SELECT
    count(*) AS months,
    if(count(DISTINCT volume) > 1 AND count(DISTINCT delay) > 1, corr(volume, delay), NULL) AS correlation
FROM (
    SELECT count(*) AS volume, avg(actual_delivery_date - promised_delivery_date) AS delay
    FROM ${drop_chrono_violations}
    GROUP BY date_trunc('month', order_date)
    HAVING delay IS NOT NULL
)
