-- Reference answer of recent_high_risk, to be appended to fact_rows.sql.
SELECT transaction_id, customer_id, amount, merchant_name
FROM fact WHERE is_high_risk AND transaction_date >= (SELECT as_of FROM clock) - 7
ORDER BY amount DESC, transaction_id
