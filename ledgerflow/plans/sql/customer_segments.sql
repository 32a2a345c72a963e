-- Reference answer of customer_segments, to be appended to fact_rows.sql.
WITH spend AS (
    SELECT customer_id, sum(amount) AS spend, count(*) AS n FROM fact WHERE status = 'COMPLETED' GROUP BY customer_id
), banded AS (
    SELECT *, CASE WHEN spend >= 50000 THEN 'VIP' WHEN spend >= 10000 THEN 'High Value'
                   WHEN spend >= 1000 THEN 'Medium Value' ELSE 'Low Value' END AS customer_segment,
              CASE WHEN spend >= 50000 THEN 1 WHEN spend >= 10000 THEN 2 WHEN spend >= 1000 THEN 3 ELSE 4 END AS rk
    FROM spend
)
SELECT customer_segment, CAST(count(*) AS BIGINT) AS customer_count,
    CAST(sum(spend) AS DOUBLE) / count(*) AS avg_total_spent, CAST(sum(n) AS DOUBLE) / count(*) AS avg_transactions
FROM banded GROUP BY customer_segment, rk ORDER BY rk
