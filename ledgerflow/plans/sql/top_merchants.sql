-- Reference answer of top_merchants, to be appended to fact_rows.sql.
SELECT merchant_name, merchant_category, CAST(count(*) AS BIGINT) AS transaction_count,
    CAST(sum(amount) AS DECIMAL(25,2)) AS total_revenue, CAST(sum(amount) AS DOUBLE) / count(*) AS avg_transaction,
    CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers
FROM fact WHERE status = 'COMPLETED' AND merchant_id IS NOT NULL
GROUP BY merchant_name, merchant_category ORDER BY total_revenue DESC, merchant_name, merchant_category LIMIT 20
