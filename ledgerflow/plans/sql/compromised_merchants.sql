-- Merchants by the share of their customers who suffer fraud at another merchant within 30 days after a visit.
WITH frauds AS (
    SELECT customer_id, merchant_id, transaction_timestamp AS at FROM fact WHERE is_fraudulent AND transaction_timestamp IS NOT NULL
),
visits AS (
    SELECT customer_id, merchant_id, transaction_timestamp AS at
    FROM fact WHERE NOT is_fraudulent AND merchant_id <> 'UNKNOWN' AND transaction_timestamp IS NOT NULL
),
victims AS (
    SELECT DISTINCT v.merchant_id, v.customer_id
    FROM visits v JOIN frauds f ON f.customer_id = v.customer_id AND f.merchant_id <> v.merchant_id
        AND f.at > v.at AND f.at <= v.at + INTERVAL 720 HOURS
),
merchants AS (
    SELECT v.merchant_id, count(DISTINCT v.customer_id) AS customers, count(DISTINCT w.customer_id) AS later_victims
    FROM visits v LEFT JOIN victims w ON w.merchant_id = v.merchant_id AND w.customer_id = v.customer_id
    GROUP BY v.merchant_id
)
SELECT merchant_id, customers, later_victims, later_victims / customers AS victim_rate,
       (later_victims / customers) / nullif((SELECT sum(later_victims) / sum(customers) FROM merchants), 0) AS lift
FROM merchants
