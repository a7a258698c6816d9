WITH decided AS (
    SELECT claims.*, insured_amount, policy_status,
           count(customer_id) FILTER (claim_date >= DATE '2023-07-01') OVER (PARTITION BY customer_id) AS recent_claims,
           NOT coalesce(policy_status <> 'Active' OR claim_amount > insured_amount, false) AS approved,
           if(approved, 'Approved', 'Rejected') AS new_status,
           coalesce(recent_claims > 3 OR claim_amount * 5 > insured_amount * 4, false) AS suspect
    FROM claims
    LEFT JOIN policies USING (policy_id)
)
SELECT claim_id, status AS old_status, new_status,
       if(approved, NULL, if(policy_status <> 'Active', 'inactive_policy', 'over_cover')) AS rejection_reason,
       nullif(concat_ws(',', if(recent_claims > 3, 'frequency', NULL),
                             if(claim_amount * 5 > insured_amount * 4, 'amount', NULL)), '') AS fraud_reasons,
       TIMESTAMP '2024-07-01 00:00:00' AS logged_at
FROM decided
