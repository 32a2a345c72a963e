-- Reference answer of require_fields, to be appended to fact_rows.sql.
SELECT * FROM txn_feed WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND amount IS NOT NULL AND transaction_date IS NOT NULL
