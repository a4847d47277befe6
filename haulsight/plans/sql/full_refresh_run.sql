-- The number of rows in each output of the refresh.
WITH cleaned AS ${clean_shipments}
SELECT 'file' AS kind, 'cleaned_csv' AS output_name, count(*) AS row_count FROM cleaned
UNION ALL SELECT 'table', 'freight_orders', count(*) FROM cleaned
UNION ALL SELECT 'report', 'otd_by_carrier', count(*) FROM ${otd_by_carrier}
UNION ALL SELECT 'report', 'otd_by_mode', count(*) FROM ${otd_by_mode}
UNION ALL SELECT 'report', 'lane_delay', count(*) FROM ${lane_delay}
UNION ALL SELECT 'report', 'cost_by_carrier', count(*) FROM ${cost_by_carrier}
UNION ALL SELECT 'report', 'monthly_trend', count(*) FROM ${monthly_trend}
UNION ALL SELECT 'report', 'worst_lanes', count(*) FROM ${worst_lanes}
UNION ALL SELECT 'report', 'carrier_rolling_delay', count(*) FROM ${carrier_rolling_delay}
UNION ALL SELECT 'report', 'cost_by_segment', count(*) FROM ${cost_by_segment}
UNION ALL SELECT 'panel', 'otd_by_carrier', count(*) FROM ${otd_by_carrier}
UNION ALL SELECT 'panel', 'delay_box_stats', count(*) FROM ${delay_box_stats}
UNION ALL SELECT 'panel', 'cost_value_sample', least(count(DISTINCT order_id), 2000) FROM cleaned
UNION ALL SELECT 'panel', 'monthly_trend', count(*) FROM ${monthly_trend}
UNION ALL SELECT 'panel', 'lane_delay_matrix', count(*) FROM ${lane_delay_matrix}
UNION ALL SELECT 'panel', 'segment_status_counts', count(*) FROM ${segment_status_counts}
