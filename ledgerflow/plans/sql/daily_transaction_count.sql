-- Reference answer of daily_transaction_count, to be appended to fact_rows.sql.
SELECT transaction_id, customer_id, transaction_date, daily_transaction_count FROM fact
