-- The quartiles and whiskers of the delay per mode.
WITH delays AS (SELECT shipping_mode, delay::DOUBLE AS delay FROM ${deliveries}),
boxes AS (
    SELECT shipping_mode, quantile_cont(delay, 0.25) AS q1, median(delay) AS median, quantile_cont(delay, 0.75) AS q3
    FROM delays
    GROUP BY ALL
)
SELECT
    shipping_mode,
    count(*) AS n,
    q1,
    median,
    q3,
    least(q1, min(delay) FILTER (delay >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
    greatest(q3, max(delay) FILTER (delay <= q3 + 1.5 * (q3 - q1))) AS whisker_high
FROM delays JOIN boxes USING (shipping_mode)
GROUP BY shipping_mode, q1, median, q3
