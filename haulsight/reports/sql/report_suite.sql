-- The rows of the eight standing reports, numbered in reading order.
WITH stacked(report, label_1, label_2, value, sort_key) AS (
    SELECT 'otd_by_carrier', carrier, NULL, on_time_percentage, -on_time_percentage FROM ${otd_by_carrier}
    UNION ALL
    SELECT 'otd_by_mode', shipping_mode, NULL, on_time_percentage, -on_time_percentage FROM ${otd_by_mode}
    UNION ALL
    SELECT 'lane_delay', origin_region, destination_region, avg_delay_days, -avg_delay_days FROM ${lane_delay}
    UNION ALL
    SELECT 'cost_by_carrier', carrier, NULL, avg_freight_cost_pct, -avg_freight_cost_pct FROM ${cost_by_carrier}
    UNION ALL
    SELECT 'monthly_trend', order_month, NULL, avg_delay_days, NULL FROM ${monthly_trend}
    UNION ALL
    SELECT 'worst_lanes', origin_region, destination_region, avg_delay_days, delay_rank FROM ${worst_lanes}
    UNION ALL
    SELECT 'carrier_rolling_delay', carrier, order_month, rolling_3m_avg_delay, NULL FROM ${carrier_rolling_delay}
    UNION ALL
    SELECT 'cost_by_segment', customer_segment, NULL, avg_freight_cost_pct, -avg_freight_cost_pct
    FROM ${cost_by_segment}
)
SELECT
    report,
    row_number() OVER (PARTITION BY report ORDER BY sort_key, label_1, label_2) AS position,
    label_1,
    label_2,
    value
FROM stacked
