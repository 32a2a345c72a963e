-- Reference answer of count_on_date, to be appended to fact_rows.sql.
SELECT CAST(count(*) AS BIGINT) AS transaction_count FROM fact WHERE transaction_date = (SELECT as_of FROM clock)
