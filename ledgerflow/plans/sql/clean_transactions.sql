-- Reference answer of clean_transactions, to be appended to fact_rows.sql.
SELECT * FROM clean
