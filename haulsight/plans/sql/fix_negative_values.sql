-- Costs without their sign.
SELECT * REPLACE (abs(freight_cost) AS freight_cost) FROM ${drop_chrono_violations}
