-- The size and the plotted range of each dashboard panel.
SELECT
    1 AS panel_no,
    'otd_by_carrier' AS panel,
    count(*) AS row_count,
    min(on_time_percentage) AS min_value,
    max(on_time_percentage) AS max_value
FROM ${otd_by_carrier}
UNION ALL SELECT 2, 'delay_box_stats', count(*), min(whisker_low), max(whisker_high) FROM ${delay_box_stats}
UNION ALL SELECT 3, 'cost_value_sample', least(count(DISTINCT order_id), 2000), NULL, NULL FROM ${clean_shipments}
UNION ALL SELECT 4, 'monthly_trend', count(*), min(total_orders), max(total_orders) FROM ${monthly_trend}
UNION ALL SELECT 5, 'lane_delay_matrix', count(*), min(avg_delay_days), max(avg_delay_days) FROM ${lane_delay_matrix}
UNION ALL
SELECT 6, 'segment_status_counts', count(*), min(late_orders + on_time_orders), max(late_orders + on_time_orders)
FROM ${segment_status_counts}
