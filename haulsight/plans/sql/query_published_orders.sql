-- The published table gives the same reports as the orders that it was cleaned from.
SELECT * FROM ${report_suite}
