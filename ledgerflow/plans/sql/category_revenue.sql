-- Reference answer of category_revenue, to be appended to fact_rows.sql.
SELECT merchant_category, CAST(sum(amount) AS DECIMAL(25,2)) AS total_revenue
FROM fact WHERE status = 'COMPLETED' GROUP BY merchant_category ORDER BY total_revenue DESC, merchant_category
