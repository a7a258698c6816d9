WITH RECURSIVE used AS (
    SELECT *, EXISTS (FROM fraud_cases e WHERE e.claim_id = claims.claim_id) AS has_case
    FROM claims
    WHERE customer_id IS NOT NULL AND policy_id IS NOT NULL
), holdings AS (
    SELECT DISTINCT customer_id, policy_id FROM used
), reach AS (
    SELECT min(customer_id) AS origin, policy_id FROM holdings GROUP BY policy_id
    UNION
    SELECT origin, onward.policy_id
    FROM reach
    JOIN holdings shared USING (policy_id)
    JOIN holdings onward ON onward.customer_id = shared.customer_id
), rings AS (
    SELECT policy_id, min(origin) AS ring_id FROM reach GROUP BY ALL
)
SELECT ring_id, count(DISTINCT customer_id) AS customer_count, count(DISTINCT policy_id) AS policy_count,
       count(*) AS claim_count, coalesce(sum(claim_amount), 0) AS claimed_total,
       count(*) FILTER (has_case) AS claims_with_case
FROM used
JOIN rings USING (policy_id)
GROUP BY ALL
HAVING customer_count >= 2
