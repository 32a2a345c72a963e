-- Every cohort has one row for each month up to the latest with activity.
WITH active AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month
    FROM fact WHERE status = 'COMPLETED' AND transaction_date IS NOT NULL),
first_months AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY customer_id),
steps AS (
    SELECT cohort_month, count(*) AS cohort_size,
           unnest(range(0, date_diff('month', cohort_month, (SELECT max(month) FROM active)) + 1)) AS months_since
    FROM first_months GROUP BY cohort_month),
seen AS (
    SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since, count(*) AS n
    FROM active JOIN first_months USING (customer_id) GROUP BY ALL)
SELECT cohort_month, CAST(months_since AS INTEGER) AS months_since, cohort_size, coalesce(n, 0) AS active_customers,
       ((20000 * coalesce(n, 0) + cohort_size) // (2 * cohort_size)) / 100 AS retention_pct
FROM steps LEFT JOIN seen USING (cohort_month, months_since)
