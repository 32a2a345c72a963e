-- Reference answer of high_risk_flag, to be appended to fact_rows.sql.
SELECT transaction_id, is_high_risk FROM fact
