SELECT customer_id, count(*) AS lifetime_claims,
       count(*) FILTER (claim_date >= DATE '2023-07-01') AS recent_claims,
       recent_claims > 3 AS still_flagged, sum(claim_amount) AS claimed_total
FROM claims
WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING lifetime_claims > 3
