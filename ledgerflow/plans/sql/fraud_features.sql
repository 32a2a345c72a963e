-- What each customer did before every transaction.
SELECT transaction_id, customer_id, transaction_timestamp, amount,
       count(*) OVER day AS count_24h,
       CAST(coalesce(sum(amount) OVER day, 0) AS DECIMAL(25,2)) AS amount_24h,
       CAST(sum(amount) OVER month AS DOUBLE) / nullif(count(*) OVER month, 0) AS avg_amount_30d,
       CAST(epoch(transaction_timestamp) - epoch(max(transaction_timestamp) OVER earlier) AS BIGINT) AS seconds_since_previous,
       merchant_id <> 'UNKNOWN'
           AND transaction_timestamp = min(transaction_timestamp) OVER (PARTITION BY customer_id, merchant_id) AS is_new_merchant,
       is_fraudulent
FROM fact
WHERE transaction_timestamp IS NOT NULL
WINDOW day AS (PARTITION BY customer_id ORDER BY transaction_timestamp
               RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       month AS (PARTITION BY customer_id ORDER BY transaction_timestamp
                 RANGE BETWEEN INTERVAL 720 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       earlier AS (PARTITION BY customer_id ORDER BY transaction_timestamp
                   RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
