-- The different amounts at which each Same Day order was seen to cost over a tenth of its value.
SELECT DISTINCT order_id, order_value, cost AS freight_cost, cost - order_value / 10 AS excess_cost
FROM (SELECT *, abs(freight_cost) AS cost FROM ${messages})
WHERE change_type != 'cancelled'
    AND shipping_mode = 'Same Day'
    AND 10 * cost::DECIMAL(30, 6) > order_value::DECIMAL(30, 6)
