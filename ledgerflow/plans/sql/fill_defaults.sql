-- Reference answer of fill_defaults, to be appended to fact_rows.sql.
SELECT transaction_id, transaction_date, transaction_timestamp, customer_id, transaction_type, amount,
    coalesce(currency, 'EUR') AS currency, status, coalesce(merchant_id, 'UNKNOWN') AS merchant_id,
    coalesce(merchant_name, 'UNKNOWN') AS merchant_name, coalesce(merchant_category, 'UNKNOWN') AS merchant_category,
    country, channel, coalesce(card_type, 'UNKNOWN') AS card_type, coalesce(is_fraudulent, false) AS is_fraudulent,
    processing_time_ms, source_file
FROM txn_feed
