WITH decided AS (
    SELECT claims.*, insured_amount, policy_status,
           count(customer_id) FILTER (claim_date >= DATE '2023-07-01') OVER (PARTITION BY customer_id) AS recent_claims,
           NOT coalesce(policy_status <> 'Active' OR claim_amount > insured_amount, false) AS approved,
           if(approved, 'Approved', 'Rejected') AS new_status,
           coalesce(recent_claims > 3 OR claim_amount * 5 > insured_amount * 4, false) AS suspect
    FROM claims
    LEFT JOIN policies USING (policy_id)
), thresholds AS (
    SELECT max_claims, unnest([50, 60, 70, 80, 90, 100]) AS cover_percent
    FROM (SELECT unnest([1, 2, 3, 4, 5, 6]) AS max_claims)
), tried AS (
    SELECT thresholds.*, claim_amount,
           coalesce(recent_claims > max_claims OR claim_amount * 100 > insured_amount * cover_percent, false)
               AS flagged,
           EXISTS (FROM fraud_cases e WHERE e.claim_id = decided.claim_id) AS has_case
    FROM thresholds
    LEFT JOIN decided ON true
)
SELECT max_claims, cover_percent,
       count(*) FILTER (flagged) AS flagged_claims,
       coalesce(sum(claim_amount) FILTER (flagged), 0) AS flagged_amount,
       count(*) FILTER (flagged AND has_case) AS flagged_with_case,
       count(*) FILTER (NOT flagged AND has_case) AS missed_with_case
FROM tried
GROUP BY ALL
