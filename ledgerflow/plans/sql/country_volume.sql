-- Reference answer of country_volume, to be appended to fact_rows.sql.
SELECT country, CAST(count(*) AS BIGINT) AS transaction_count,
    CAST(sum(amount) AS DECIMAL(25,2)) AS total_amount, CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers,
    CAST(sum(amount) AS DOUBLE) / count(*) AS avg_transaction
FROM fact WHERE country IS NOT NULL
GROUP BY country ORDER BY total_amount DESC, country LIMIT 20
