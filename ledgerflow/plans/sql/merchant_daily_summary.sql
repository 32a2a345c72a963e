-- Reference answer of merchant_daily_summary, to be appended to fact_rows.sql.
SELECT merchant_id, merchant_name, merchant_category, transaction_date,
    CAST(count(*) AS BIGINT) AS transaction_count, CAST(sum(amount) AS DECIMAL(25,2)) AS total_revenue,
    CAST(CAST(((2 * CAST((sum(amount)) * 100 AS BIGINT) + (count(*))) // (2 * (count(*)))) AS DECIMAL(38,0)) / 100 AS DECIMAL(15,2)) AS avg_transaction,
    CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers
FROM fact GROUP BY merchant_id, merchant_name, merchant_category, transaction_date
