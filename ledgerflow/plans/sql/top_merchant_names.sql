-- Reference answer of top_merchant_names, to be appended to fact_rows.sql.
SELECT merchant_name, CAST(count(*) AS BIGINT) AS count, CAST(sum(amount) AS DECIMAL(25,2)) AS total
FROM fact WHERE status = 'COMPLETED' GROUP BY merchant_name ORDER BY total DESC, merchant_name LIMIT 20
