-- Reference answer of hourly_pattern, to be appended to fact_rows.sql.
SELECT hour, CAST(count(*) AS BIGINT) AS transaction_count, CAST(sum(amount) AS DOUBLE) / count(*) AS avg_amount
FROM fact WHERE transaction_date >= (SELECT as_of FROM clock) - 7
GROUP BY hour ORDER BY hour ASC NULLS LAST
