-- Every raw row is tested by every rule.
WITH tested AS (
    SELECT CAST(try_strptime(regexp_extract(source_file, '(\d{8})', 1), '%Y%m%d') AS DATE) AS landing_date, {
        'missing_field': transaction_id IS NULL OR customer_id IS NULL OR amount IS NULL OR transaction_date IS NULL,
        'bad_time': (transaction_date IS NOT NULL AND (NOT regexp_full_match(transaction_date, '\d{4}-\d{2}-\d{2}')
                OR try_strptime(transaction_date, '%Y-%m-%d') IS NULL))
            OR (transaction_timestamp IS NOT NULL AND (NOT regexp_full_match(transaction_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                OR try_strptime(transaction_timestamp, '%Y-%m-%d %H:%M:%S') IS NULL)),
        'bad_amount': amount IS NOT NULL AND (isnan(amount) OR amount <= 0 OR amount > 1000000),
        'repeated_id': transaction_id IS NOT NULL AND count(*) OVER (PARTITION BY transaction_id) > 1,
        'unknown_type': transaction_type IS NOT NULL AND transaction_type NOT IN (SELECT transaction_type FROM txn_type_seed WHERE transaction_type IS NOT NULL),
        'unknown_customer': customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customer_export WHERE customer_id IS NOT NULL),
        'unknown_merchant': merchant_id IS NOT NULL AND merchant_id NOT IN (SELECT merchant_id FROM merchant_export WHERE merchant_id IS NOT NULL)
    } AS failed FROM txn_feed),
results AS (
    SELECT landing_date, unnest(map_entries(MAP {
        'missing_field': failed.missing_field, 'bad_time': failed.bad_time, 'bad_amount': failed.bad_amount, 'repeated_id': failed.repeated_id,
        'unknown_type': failed.unknown_type, 'unknown_customer': failed.unknown_customer, 'unknown_merchant': failed.unknown_merchant})) AS result
    FROM tested)
SELECT landing_date, result.key AS rule, count(*) AS records, count(*) FILTER (result.value) AS failures,
       count(*) FILTER (result.value) <= 0.01 * count(*) AS passed
FROM results GROUP BY ALL
