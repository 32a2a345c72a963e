-- Each transaction with the customer and merchant version valid at its time.
WITH customer_versions AS (
    SELECT DISTINCT customer_id, account_type, city, CAST(CAST(risk_score AS VARCHAR) AS DECIMAL(5,2)) AS risk_score, updated_at
    FROM customer_export
),
customers AS (
    SELECT *, row_number() OVER w = 1 AS is_first, lead(updated_at) OVER w AS until
    FROM customer_versions WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at)
),
merchant_versions AS (
    SELECT DISTINCT merchant_id, merchant_name, category, mcc_code, country, updated_at FROM merchant_export
),
merchants AS (
    SELECT *, row_number() OVER w = 1 AS is_first, lead(updated_at) OVER w AS until
    FROM merchant_versions WINDOW w AS (PARTITION BY merchant_id ORDER BY updated_at)
)
SELECT f.transaction_id, f.transaction_date, f.transaction_timestamp, f.customer_id, f.transaction_type, f.amount, f.status,
       f.channel, f.is_high_risk, c.account_type, c.city AS customer_city, c.risk_score AS customer_risk_score, f.merchant_id,
       CASE WHEN m.merchant_id IS NULL THEN f.merchant_name ELSE m.merchant_name END AS merchant_name,
       CASE WHEN m.merchant_id IS NULL THEN f.merchant_category ELSE m.category END AS merchant_category,
       m.mcc_code, m.country AS merchant_country, t.category AS type_category, t.risk_level AS type_risk_level
FROM fact f
LEFT JOIN customers c ON c.customer_id = f.customer_id
    AND (CASE WHEN f.transaction_timestamp IS NULL THEN c.until IS NULL
              ELSE (c.is_first OR c.updated_at <= f.transaction_timestamp) AND (c.until IS NULL OR f.transaction_timestamp < c.until) END)
LEFT JOIN merchants m ON m.merchant_id = f.merchant_id
    AND (CASE WHEN f.transaction_timestamp IS NULL THEN m.until IS NULL
              ELSE (m.is_first OR m.updated_at <= f.transaction_timestamp) AND (m.until IS NULL OR f.transaction_timestamp < m.until) END)
LEFT JOIN (SELECT DISTINCT * FROM txn_type_seed) t ON t.transaction_type = f.transaction_type
