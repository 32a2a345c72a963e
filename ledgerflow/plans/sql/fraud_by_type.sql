-- Reference answer of fraud_by_type, to be appended to fact_rows.sql.
SELECT transaction_type, CAST(count(*) AS BIGINT) AS total_transactions,
    CAST(count(*) FILTER (WHERE is_fraudulent) AS BIGINT) AS fraud_count,
    CAST(CAST(((2 * 10000 * CAST(count(*) FILTER (WHERE is_fraudulent) AS BIGINT) + CAST(count(*) AS BIGINT)) // (2 * CAST(count(*) AS BIGINT))) AS DECIMAL(38,0)) / 100 AS DECIMAL(7,2)) AS fraud_rate_pct,
    CAST(sum(amount) FILTER (WHERE is_fraudulent) AS DOUBLE) / nullif(count(*) FILTER (WHERE is_fraudulent), 0) AS avg_fraud_amount
FROM fact GROUP BY transaction_type ORDER BY fraud_count DESC, transaction_type
