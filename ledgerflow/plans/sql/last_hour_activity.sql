-- Reference answer of last_hour_activity, to be appended to fact_rows.sql.
SELECT CAST(count(*) AS BIGINT) AS transaction_count, CAST(sum(amount) AS DECIMAL(25,2)) AS total_amount,
    CAST(sum(amount) AS DOUBLE) / nullif(count(*), 0) AS avg_amount,
    CAST(sum(CASE WHEN is_fraudulent THEN 1 ELSE 0 END) AS BIGINT) AS fraud_alerts,
    CAST(sum(CASE WHEN status = 'FAILED' THEN 1 ELSE 0 END) AS BIGINT) AS failed_transactions
FROM fact WHERE transaction_timestamp >= (SELECT now_ts FROM clock) - INTERVAL 1 HOUR
