-- The on-time rates of the four main modes, fastest first.
SELECT *
FROM (VALUES ('Same Day', 1), ('Express', 2), ('Standard', 3), ('Freight/LTL', 4)) AS modes(shipping_mode, position)
LEFT JOIN ${otd_by_mode} USING (shipping_mode)
