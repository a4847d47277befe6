-- Whether each order kept its promise.
SELECT order_id, actual_delivery_date <= promised_delivery_date AS on_time FROM ${drop_chrono_violations}
