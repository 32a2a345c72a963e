-- Each figure is a total over a count, for the day itself and for the seven days before it.
WITH figures AS (
    SELECT transaction_date, channel, 'FRAUD' AS alert_type, CAST(is_fraudulent AS INTEGER) AS part FROM fact
    UNION ALL SELECT transaction_date, channel, 'FAILED', CAST(coalesce(status = 'FAILED', false) AS INTEGER) FROM fact
    UNION ALL SELECT transaction_date, channel, 'SLOW', processing_time_ms FROM fact),
daily AS (
    SELECT transaction_date, channel, alert_type, sum(part) AS total, count(part) AS n
    FROM figures WHERE transaction_date IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT d.transaction_date, d.channel, d.alert_type, any_value(d.total / nullif(d.n, 0)) AS observed,
           sum(b.total) / nullif(sum(b.n), 0) AS baseline
    FROM daily d LEFT JOIN daily b ON b.channel IS NOT DISTINCT FROM d.channel AND b.alert_type = d.alert_type
        AND b.transaction_date BETWEEN d.transaction_date - 7 AND d.transaction_date - 1
    GROUP BY ALL)
SELECT *, coalesce(observed > 2 * baseline, false) AS is_alert FROM compared
