-- Reference answer of transaction_kpis, to be appended to fact_rows.sql.
SELECT CAST(count(*) AS BIGINT) AS total_transactions,
    CAST(sum(amount) FILTER (WHERE status = 'COMPLETED') AS DECIMAL(15,2)) AS total_amount,
    CAST(CAST(((2 * CAST((sum(amount) FILTER (WHERE status = 'COMPLETED')) * 100 AS BIGINT) + (count(*) FILTER (WHERE status = 'COMPLETED'))) // (2 * (count(*) FILTER (WHERE status = 'COMPLETED')))) AS DECIMAL(38,0)) / 100 AS DECIMAL(10,2)) AS avg_amount,
    CAST(count(*) FILTER (WHERE is_fraudulent) AS BIGINT) AS fraud_count,
    CAST(count(*) FILTER (WHERE is_high_risk) AS BIGINT) AS high_risk_count,
    max(transaction_timestamp) AS latest_transaction, min(transaction_timestamp) AS oldest_transaction,
    CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers,
    CAST(count(DISTINCT merchant_id) AS BIGINT) AS unique_merchants
FROM fact
