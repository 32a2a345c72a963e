-- Reference answer of daily_running_total, to be appended to fact_rows.sql.
SELECT transaction_id, customer_id, transaction_date, daily_cumulative_amount FROM fact
