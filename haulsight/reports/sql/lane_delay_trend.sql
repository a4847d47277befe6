-- The slope of each lane's monthly mean delay.
SELECT
    origin_region,
    destination_region,
    count(*) AS months,
    arg_min(delay, month_no) AS first_month_delay,
    arg_max(delay, month_no) AS last_month_delay,
    if(count(*) > 1, regr_slope(delay, month_no), NULL) AS slope_days_per_month
FROM (SELECT origin_region, destination_region, month_no, avg(delay) AS delay FROM ${deliveries} GROUP BY ALL)
GROUP BY ALL
