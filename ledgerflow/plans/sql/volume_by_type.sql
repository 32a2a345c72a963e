-- Reference answer of volume_by_type, to be appended to fact_rows.sql.
SELECT transaction_type, CAST(count(*) AS BIGINT) AS count,
    CAST(CAST(((2 * CAST((sum(amount)) * 100 AS BIGINT) + (count(*))) // (2 * (count(*)))) AS DECIMAL(38,0)) / 100 AS DECIMAL(10,2)) AS avg_amount
FROM fact GROUP BY transaction_type ORDER BY count DESC, transaction_type
