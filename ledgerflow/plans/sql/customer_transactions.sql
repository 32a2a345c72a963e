-- Reference answer of customer_transactions, to be appended to fact_rows.sql.
SELECT * FROM fact WHERE customer_id = 'CUST00000001'
