-- Reference answer of daily_volume_trend, to be appended to fact_rows.sql.
SELECT transaction_date, CAST(count(*) AS BIGINT) AS transaction_count,
    CAST(sum(amount) AS DECIMAL(25,2)) AS total_amount, CAST(sum(amount) AS DOUBLE) / count(*) AS avg_amount,
    CAST(count(DISTINCT customer_id) AS BIGINT) AS active_customers
FROM fact WHERE transaction_date >= (SELECT as_of FROM clock) - 30
GROUP BY transaction_date ORDER BY transaction_date DESC
