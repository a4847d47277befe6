-- The twenty lanes with the most deliveries.
SELECT *, (row_number() OVER (ORDER BY total_orders DESC, origin_region, destination_region))::INT AS position
FROM ${lane_delay}
QUALIFY position <= 20
