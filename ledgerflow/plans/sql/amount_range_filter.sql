-- Reference answer of amount_range_filter, to be appended to fact_rows.sql.
SELECT * FROM txn_feed WHERE amount > 0 AND amount <= 1000000 AND NOT isnan(amount)
