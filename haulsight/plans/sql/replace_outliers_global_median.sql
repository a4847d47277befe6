-- Impossible weights replaced by the median of the others.
SELECT * REPLACE (if(weight_kg > 50000, (SELECT median_weight_kg FROM ${cleaning_audit}), weight_kg) AS weight_kg)
FROM ${drop_chrono_violations}
