-- Defective rows, and spend before and after cleaning, per carrier and month.
WITH raw AS (
    SELECT
        carrier,
        strftime(order_date, '%Y-%m') AS order_month,
        count(*) AS row_count,
        count(*) FILTER (
            actual_delivery_date < order_date OR customer_segment IS NULL OR weight_kg > 50000
            OR freight_cost IS NULL OR freight_cost NOT BETWEEN 0 AND 1000000
        ) AS defective_rows,
        100 * defective_rows / row_count AS defect_pct,
        sum(freight_cost) AS raw_spend
    FROM ${load_shipments}
    GROUP BY carrier, order_month
),
cleaned AS (
    SELECT carrier, strftime(order_date, '%Y-%m') AS order_month, sum(freight_cost) AS cleaned_spend
    FROM ${clean_shipments}
    GROUP BY ALL
)
SELECT raw.*, cleaned_spend
FROM raw LEFT JOIN cleaned ON raw.carrier IS NOT DISTINCT FROM cleaned.carrier AND raw.order_month = cleaned.order_month
