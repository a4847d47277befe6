-- The finding of each standing report.
WITH suite AS (SELECT * FROM ${report_suite} WHERE value IS NOT NULL),
findings AS (
    SELECT report, 'highest' AS role, label_1, label_2, value FROM suite
    WHERE report != 'monthly_trend'
    QUALIFY row_number() OVER (PARTITION BY report ORDER BY value DESC, position) = 1
    UNION ALL
    SELECT report, 'lowest', label_1, label_2, value FROM suite
    WHERE report IN ('otd_by_carrier', 'otd_by_mode')
    QUALIFY row_number() OVER (PARTITION BY report ORDER BY value, position DESC) = 1
    UNION ALL
    SELECT 'monthly_trend', 'highest', order_month, NULL, total_orders FROM ${peak_row}
)
SELECT
    *,
    format(
        CASE report
            WHEN 'otd_by_carrier' THEN 'Carrier {0} has the {3} on-time rate, {2}%.'
            WHEN 'otd_by_mode' THEN 'Mode {0} has the {3} on-time rate, {2}%.'
            WHEN 'lane_delay' THEN 'The lane from {0} to {1} has the highest mean delay, {2} days.'
            WHEN 'cost_by_carrier' THEN 'Carrier {0} bills the most relative to order value, {2}% on average.'
            WHEN 'monthly_trend' THEN 'The busiest month was {0}, with {2} orders.'
            WHEN 'worst_lanes' THEN 'The lane from {0} to {1} heads the worst lanes, with a mean delay of {2} days.'
            WHEN 'cost_by_segment'
                THEN 'Segment {0} pays the most for freight relative to order value, {2}% on average.'
            ELSE 'Carrier {0} reached the highest three-month mean delay, {2} days, in {1}.'
        END,
        coalesce(label_1, '(unknown)'),
        coalesce(label_2, '(unknown)'),
        rtrim(rtrim(printf('%.2f', value), '0'), '.'),
        role
    ) AS sentence
FROM findings
