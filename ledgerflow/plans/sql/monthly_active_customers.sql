-- Reference answer of monthly_active_customers, to be appended to fact_rows.sql.
WITH monthly AS (
    SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, count(DISTINCT customer_id) AS active_customers
    FROM fact WHERE status = 'COMPLETED' AND transaction_date IS NOT NULL GROUP BY 1
)
SELECT month, CAST(active_customers AS BIGINT) AS active_customers,
    CAST(sum(active_customers) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_customers
FROM monthly ORDER BY month DESC LIMIT 12
