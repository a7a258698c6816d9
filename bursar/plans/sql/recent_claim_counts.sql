SELECT customer_id, count(*) AS recent_claims
FROM claims
WHERE customer_id IS NOT NULL AND claim_date >= DATE '2023-07-01'
GROUP BY ALL
