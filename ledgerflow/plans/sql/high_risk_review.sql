-- Reference answer of high_risk_review, to be appended to fact_rows.sql.
SELECT transaction_id, transaction_timestamp, customer_id, amount, transaction_type, merchant_name,
    CASE WHEN is_fraudulent THEN 'Confirmed Fraud' WHEN amount > 10000 THEN 'High Amount'
         WHEN daily_transaction_count > 20 THEN 'High Frequency' ELSE 'Other Risk' END AS risk_reason
FROM fact WHERE is_high_risk AND transaction_date >= (SELECT as_of FROM clock) - 7
ORDER BY amount DESC, transaction_id LIMIT 50
