-- The first and the last carrier by on-time rate.
WITH carriers AS ${otd_by_carrier}
(SELECT 'highest' AS role, * FROM carriers ORDER BY on_time_percentage DESC, carrier LIMIT 1)
UNION ALL
(SELECT 'lowest', * FROM carriers ORDER BY on_time_percentage, carrier DESC NULLS FIRST LIMIT 1)
