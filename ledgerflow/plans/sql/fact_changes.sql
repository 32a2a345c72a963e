-- What each landing month inserted, updated or deleted in the clean rows, from the state after every month.
WITH latest AS (
    SELECT *, regexp_extract(source_file, '(\d{6})', 1) AS landing_month FROM txn_feed
    WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id, landing_month
        ORDER BY source_file DESC, customer_id DESC NULLS LAST, amount DESC NULLS LAST, transaction_date DESC NULLS LAST,
                 transaction_timestamp DESC NULLS LAST, transaction_type DESC NULLS LAST, currency DESC NULLS LAST,
                 status DESC NULLS LAST, merchant_id DESC NULLS LAST, merchant_name DESC NULLS LAST,
                 merchant_category DESC NULLS LAST, country DESC NULLS LAST, channel DESC NULLS LAST,
                 card_type DESC NULLS LAST, is_fraudulent DESC NULLS LAST, processing_time_ms DESC NULLS LAST) = 1
),
states AS (
    SELECT landing_month, transaction_id,
        CASE WHEN customer_id IS NOT NULL AND transaction_date IS NOT NULL AND amount > 0 AND amount <= 1000000 AND NOT isnan(amount) THEN {
            'transaction_date': CASE WHEN regexp_full_match(transaction_date, '\d{4}-\d{2}-\d{2}')
                                     THEN CAST(try_strptime(transaction_date, '%Y-%m-%d') AS DATE) END,
            'transaction_timestamp': CASE WHEN regexp_full_match(transaction_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                                          THEN try_strptime(transaction_timestamp, '%Y-%m-%d %H:%M:%S') END,
            'customer_id': customer_id, 'transaction_type': transaction_type,
            'amount': TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(15,2)), 'currency': coalesce(currency, 'EUR'), 'status': status,
            'merchant_id': coalesce(merchant_id, 'UNKNOWN'), 'merchant_name': coalesce(merchant_name, 'UNKNOWN'),
            'merchant_category': coalesce(merchant_category, 'UNKNOWN'), 'country': country, 'channel': channel,
            'card_type': coalesce(card_type, 'UNKNOWN'), 'is_fraudulent': coalesce(is_fraudulent, false),
            'processing_time_ms': processing_time_ms} END AS after
    FROM latest
),
steps AS (SELECT *, lag(after) OVER (PARTITION BY transaction_id ORDER BY landing_month) AS before FROM states)
SELECT landing_month, transaction_id,
       CASE WHEN before IS NULL THEN 'INSERT' WHEN after IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS change_type,
       unnest(coalesce(after, before))
FROM steps
WHERE before IS DISTINCT FROM after
