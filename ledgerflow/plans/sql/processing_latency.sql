-- Reference answer of processing_latency, to be appended to fact_rows.sql.
SELECT transaction_type,
    CAST(sum(processing_time_ms) AS DOUBLE) / count(*) AS avg_processing_ms,
    min(processing_time_ms) AS min_processing_ms, max(processing_time_ms) AS max_processing_ms,
    CAST(quantile_cont(processing_time_ms, 0.95) AS DOUBLE) AS p95_processing_ms
FROM fact WHERE processing_time_ms IS NOT NULL
GROUP BY transaction_type ORDER BY avg_processing_ms DESC, transaction_type
