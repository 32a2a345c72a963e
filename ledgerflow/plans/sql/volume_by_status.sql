-- Reference answer of volume_by_status, to be appended to fact_rows.sql.
SELECT status, CAST(count(*) AS BIGINT) AS count, CAST(sum(amount) AS DECIMAL(25,2)) AS total_amount
FROM fact GROUP BY status ORDER BY count DESC, status
