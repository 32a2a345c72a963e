-- Reference answer of latest_transactions, to be appended to fact_rows.sql.
SELECT transaction_id, transaction_timestamp, customer_id, transaction_type, amount, status, merchant_name
FROM fact ORDER BY transaction_timestamp DESC NULLS FIRST, transaction_id LIMIT 20
