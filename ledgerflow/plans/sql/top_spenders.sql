-- Reference answer of top_spenders, to be appended to fact_rows.sql.
SELECT customer_id, CAST(sum(amount) AS DECIMAL(25,2)) AS total_spent
FROM fact WHERE status = 'COMPLETED' GROUP BY customer_id ORDER BY total_spent DESC, customer_id LIMIT 100
