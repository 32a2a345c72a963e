-- Reference answer of time_of_day, to be appended to fact_rows.sql.
SELECT transaction_id, time_of_day FROM fact
