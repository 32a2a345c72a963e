-- Reference answer of top_customers, to be appended to fact_rows.sql.
SELECT customer_id, CAST(count(*) AS BIGINT) AS transaction_count,
    CAST(sum(amount) AS DECIMAL(25,2)) AS total_spent, CAST(sum(amount) AS DOUBLE) / count(*) AS avg_transaction,
    CAST(count(DISTINCT merchant_id) AS BIGINT) AS unique_merchants, max(transaction_date) AS last_transaction
FROM fact WHERE status = 'COMPLETED'
GROUP BY customer_id ORDER BY total_spent DESC, customer_id LIMIT 20
