-- Reference answer of customer_daily_summary, to be appended to fact_rows.sql.
SELECT customer_id, transaction_date, CAST(any_value(year) AS INTEGER) AS year,
    CAST(any_value(month) AS INTEGER) AS month, CAST(any_value(day) AS INTEGER) AS day,
    CAST(count(*) AS BIGINT) AS transaction_count, CAST(sum(amount) AS DECIMAL(25,2)) AS total_amount,
    CAST(CAST(((2 * CAST((sum(amount)) * 100 AS BIGINT) + (count(*))) // (2 * (count(*)))) AS DECIMAL(38,0)) / 100 AS DECIMAL(15,2)) AS avg_amount,
    min(amount) AS min_amount, max(amount) AS max_amount,
    CAST(count(DISTINCT merchant_id) AS BIGINT) AS unique_merchants,
    CAST(count(*) FILTER (WHERE is_fraudulent) AS BIGINT) AS fraud_count,
    CAST(count(*) FILTER (WHERE status = 'COMPLETED') AS BIGINT) AS completed_count,
    CAST(count(*) FILTER (WHERE status = 'FAILED') AS BIGINT) AS failed_count
FROM fact GROUP BY customer_id, transaction_date
