-- Reference answer of enrich_transactions, to be appended to fact_rows.sql.
SELECT * FROM fact
