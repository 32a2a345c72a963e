-- Reference answer of parse_temporal, to be appended to fact_rows.sql.
SELECT transaction_id,
    CASE WHEN regexp_full_match(transaction_date, '\d{4}-\d{2}-\d{2}')
         THEN CAST(try_strptime(transaction_date, '%Y-%m-%d') AS DATE) END AS transaction_date,
    CASE WHEN regexp_full_match(transaction_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(transaction_timestamp, '%Y-%m-%d %H:%M:%S') END AS transaction_timestamp,
    customer_id, transaction_type, amount, currency, status, merchant_id, merchant_name, merchant_category,
    country, channel, card_type, is_fraudulent, processing_time_ms, source_file
FROM txn_feed
