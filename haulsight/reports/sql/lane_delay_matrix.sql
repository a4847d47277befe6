-- The mean delay in every cell of the grid of known origins and destinations.
WITH lanes AS (SELECT * FROM ${lane_delay} WHERE origin_region IS NOT NULL AND destination_region IS NOT NULL),
grid AS (
    SELECT origin_region, unnest((SELECT list(DISTINCT destination_region) FROM lanes)) AS destination_region
    FROM (SELECT DISTINCT origin_region FROM lanes)
)
SELECT origin_region, destination_region, avg_delay_days
FROM grid LEFT JOIN lanes USING (origin_region, destination_region)
