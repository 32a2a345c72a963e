-- Reference answer of top_customers_gross, to be appended to fact_rows.sql.
SELECT customer_id, CAST(sum(amount) AS DECIMAL(25,2)) AS total
FROM fact GROUP BY customer_id ORDER BY total DESC, customer_id LIMIT 10
