-- Rows of every landing file by what became of them: replaced by another copy, rejected, or loaded on a date.
SELECT r.source_file,
       CASE WHEN r.rn > 1 THEN 'REPLACED' WHEN c.transaction_id IS NULL THEN 'REJECTED' ELSE 'LOADED' END AS outcome,
       CASE WHEN r.rn > 1 THEN d.source_file END AS kept_file,
       CASE WHEN r.rn = 1 THEN c.transaction_date END AS transaction_date,
       count(*) AS row_count
FROM ranked r
JOIN deduped d ON d.transaction_id IS NOT DISTINCT FROM r.transaction_id
LEFT JOIN clean c ON c.transaction_id = r.transaction_id
GROUP BY ALL
