-- The verdict on each delivery.
SELECT order_id, if(on_time, 'On-Time', 'Late') AS status FROM ${deliveries}
