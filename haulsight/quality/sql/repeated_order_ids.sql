-- The cleaned orders that have copies.
SELECT order_id, min(carrier) AS carrier, count(*) AS copies, (count(*) - 1) * min(freight_cost) AS overstated_cost
FROM ${clean_shipments}
GROUP BY order_id
HAVING count(*) > 1
