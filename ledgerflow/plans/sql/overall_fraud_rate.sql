-- Reference answer of overall_fraud_rate, to be appended to fact_rows.sql.
SELECT 100.0 * count(*) FILTER (WHERE is_fraudulent) / nullif(count(*), 0) AS fraud_rate_pct FROM fact
