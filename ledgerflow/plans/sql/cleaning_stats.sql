-- Reference answer of cleaning_stats, to be appended to fact_rows.sql.
SELECT CAST((SELECT count(*) FROM txn_feed) AS BIGINT) AS records_read,
    CAST((SELECT count(*) FROM txn_feed) - (SELECT count(*) FROM deduped) AS BIGINT) AS duplicates_removed,
    CAST((SELECT count(*) FROM deduped) - (SELECT count(*) FROM clean) AS BIGINT) AS invalid_records,
    CAST((SELECT count(*) FROM clean) AS BIGINT) AS records_after_cleaning
