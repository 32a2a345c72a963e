-- Reference answer of calendar_parts, to be appended to fact_rows.sql.
SELECT transaction_id, year, month, day, day_of_week, hour FROM fact
