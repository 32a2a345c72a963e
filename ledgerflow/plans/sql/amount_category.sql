-- Reference answer of amount_category, to be appended to fact_rows.sql.
SELECT transaction_id, amount_category FROM fact
