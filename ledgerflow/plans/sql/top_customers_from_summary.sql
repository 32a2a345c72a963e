-- Reference answer of top_customers_from_summary, to be appended to fact_rows.sql.
WITH summary AS (
    SELECT customer_id, transaction_date, count(*) AS transaction_count, sum(amount) AS total_amount,
        CAST(((2 * CAST((sum(amount)) * 100 AS BIGINT) + (count(*))) // (2 * (count(*)))) AS DECIMAL(38,0)) / 100 AS avg_amount
    FROM fact GROUP BY customer_id, transaction_date
)
SELECT customer_id, CAST(sum(transaction_count) AS BIGINT) AS total_transactions,
    CAST(sum(total_amount) AS DECIMAL(25,2)) AS total_spent,
    CAST(sum(avg_amount) AS DOUBLE) / count(avg_amount) AS avg_transaction,
    max(transaction_date) AS last_transaction_date
FROM summary WHERE transaction_date >= (SELECT as_of FROM clock) - 30
GROUP BY customer_id ORDER BY total_spent DESC, customer_id LIMIT 50
