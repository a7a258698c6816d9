WITH decided AS (
    SELECT claims.*, insured_amount, policy_status,
           count(customer_id) FILTER (claim_date >= DATE '2023-07-01') OVER (PARTITION BY customer_id) AS recent_claims,
           NOT coalesce(policy_status <> 'Active' OR claim_amount > insured_amount, false) AS approved,
           if(approved, 'Approved', 'Rejected') AS new_status,
           coalesce(recent_claims > 3 OR claim_amount * 5 > insured_amount * 4, false) AS suspect
    FROM claims
    LEFT JOIN policies USING (policy_id)
), requested AS (
    FROM decided SEMI JOIN claim_requests USING (claim_id)
)
SELECT customer_id, claim_id, 'Possible Fraud' AS fraud_type, TIMESTAMP '2024-07-01 00:00:00' AS detection_date
FROM requested
WHERE suspect
