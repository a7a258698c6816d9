WITH decided AS (
    SELECT claims.*,
           count(customer_id) FILTER (claim_date >= DATE '2023-07-01') OVER (PARTITION BY customer_id) AS recent_claims,
           NOT coalesce(policy_status <> 'Active' OR claim_amount > insured_amount, false) AS approved,
           coalesce(recent_claims > 3 OR claim_amount * 5 > insured_amount * 4, false) AS suspect
    FROM claims
    LEFT JOIN policies USING (policy_id)
), paid AS (
    SELECT claim_id, sum(amount_payment) AS paid_total FROM payments GROUP BY claim_id
)
SELECT claim_id,
       if(approved, 'Approved', 'Rejected') AS status,
       coalesce(if(approved, claim_amount, NULL), 0) AS amount_due,
       coalesce(paid_total, 0) AS paid_before,
       amount_due - paid_before AS adjustment,
       if(EXISTS (FROM fraud_cases WHERE fraud_cases.claim_id = decided.claim_id),
          if(suspect, 'kept', 'withdrawn'), if(suspect, 'opened', 'none')) AS case_action
FROM decided
LEFT JOIN paid USING (claim_id)
WHERE decided.status = 'Processed'
