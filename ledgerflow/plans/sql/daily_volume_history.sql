-- Reference answer of daily_volume_history, to be appended to fact_rows.sql.
SELECT transaction_date, CAST(count(*) AS BIGINT) AS count, CAST(sum(amount) AS DECIMAL(25,2)) AS total
FROM fact WHERE transaction_date IS NOT NULL GROUP BY transaction_date ORDER BY transaction_date DESC
