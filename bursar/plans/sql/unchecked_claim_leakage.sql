WITH decided AS (
    SELECT claims.*, insured_amount, policy_status,
           count(customer_id) FILTER (claim_date >= DATE '2023-07-01') OVER (PARTITION BY customer_id) AS recent_claims,
           NOT coalesce(policy_status <> 'Active' OR claim_amount > insured_amount, false) AS approved,
           if(approved, 'Approved', 'Rejected') AS new_status,
           coalesce(recent_claims > 3 OR claim_amount * 5 > insured_amount * 4, false) AS suspect
    FROM claims
    LEFT JOIN policies USING (policy_id)
)
SELECT date_trunc('month', claim_date)::DATE AS claim_month,
       if(approved, 'approved', if(policy_status <> 'Active', 'inactive_policy', 'over_cover')) AS verdict,
       count(*) AS claim_count,
       coalesce(sum(claim_amount), 0) AS unchecked_paid,
       coalesce(sum(claim_amount) FILTER (NOT approved), 0) AS overpaid,
       count(*) FILTER (NOT suspect) AS needless_cases
FROM decided
GROUP BY ALL
