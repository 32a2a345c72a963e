-- Reference answer of time_of_day_profile, to be appended to fact_rows.sql.
SELECT time_of_day, CAST(count(*) AS BIGINT) AS transaction_count, CAST(sum(amount) AS DOUBLE) / count(*) AS avg_amount,
    CAST(sum(processing_time_ms) AS DOUBLE) / nullif(count(processing_time_ms), 0) AS avg_processing_ms
FROM fact WHERE transaction_date >= (SELECT as_of FROM clock) - 7
GROUP BY time_of_day
ORDER BY CASE time_of_day WHEN 'MORNING' THEN 1 WHEN 'AFTERNOON' THEN 2 WHEN 'EVENING' THEN 3 ELSE 4 END
