-- One row for each customer and version time, valid until the next version.
WITH versions AS (SELECT DISTINCT ON (customer_id, updated_at) * FROM customer_export)
SELECT customer_id, first_name, last_name, email, phone, country, city, account_created, account_type,
       CAST(CAST(risk_score AS VARCHAR) AS DECIMAL(5,2)) AS risk_score, updated_at AS valid_from,
       lead(updated_at) OVER own AS valid_to, lead(updated_at) OVER own IS NULL AS is_current
FROM versions WINDOW own AS (PARTITION BY customer_id ORDER BY updated_at)
