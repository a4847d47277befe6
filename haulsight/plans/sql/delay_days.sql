-- Each order's signed days past its promise.
SELECT order_id, (actual_delivery_date - promised_delivery_date)::INT AS delay_days FROM ${drop_chrono_violations}
