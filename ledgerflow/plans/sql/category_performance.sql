-- Reference answer of category_performance, to be appended to fact_rows.sql.
SELECT merchant_category, CAST(count(*) AS BIGINT) AS transaction_count,
    CAST(sum(amount) AS DECIMAL(25,2)) AS total_revenue, CAST(sum(amount) AS DOUBLE) / count(*) AS avg_transaction,
    CAST(count(DISTINCT merchant_id) AS BIGINT) AS merchant_count,
    CAST(count(DISTINCT customer_id) AS BIGINT) AS customer_count
FROM fact WHERE status = 'COMPLETED' AND merchant_category IS NOT NULL
GROUP BY merchant_category ORDER BY total_revenue DESC, merchant_category
