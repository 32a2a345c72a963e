-- Reference answer of dedupe_transactions, to be appended to fact_rows.sql.
SELECT * FROM deduped
