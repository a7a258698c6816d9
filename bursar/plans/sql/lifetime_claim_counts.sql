SELECT customer_id, count(*) AS lifetime_claims
FROM claims
WHERE customer_id IS NOT NULL
GROUP BY ALL
