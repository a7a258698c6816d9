WITH filings AS (
    SELECT claim_id, lag(claim_id) OVER alike AS previous_claim_id, customer_id, claim_amount,
           (claim_date - lag(claim_date) OVER alike)::INT AS days_apart
    FROM claims
    WHERE customer_id IS NOT NULL AND policy_id IS NOT NULL AND claim_amount IS NOT NULL AND claim_date IS NOT NULL
    WINDOW alike AS (PARTITION BY customer_id, policy_id, claim_amount ORDER BY claim_date, claim_id)
)
SELECT *,
       EXISTS (FROM payments e WHERE e.claim_id = filings.claim_id)
           AND EXISTS (FROM payments e WHERE e.claim_id = previous_claim_id) AS both_paid
FROM filings
WHERE days_apart <= 30
