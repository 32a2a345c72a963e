-- Reference answer of fraud_alerts, to be appended to fact_rows.sql.
SELECT * FROM fact WHERE is_fraudulent
