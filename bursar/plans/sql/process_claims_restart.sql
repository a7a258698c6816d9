WITH decided AS (
    SELECT claims.*, insured_amount, policy_status,
           count(customer_id) FILTER (claim_date >= DATE '2023-07-01') OVER (PARTITION BY customer_id) AS recent_claims,
           NOT coalesce(policy_status <> 'Active' OR claim_amount > insured_amount, false) AS approved,
           if(approved, 'Approved', 'Rejected') AS new_status,
           coalesce(recent_claims > 3 OR claim_amount * 5 > insured_amount * 4, false) AS suspect
    FROM claims
    LEFT JOIN policies USING (policy_id)
), pending AS (
    FROM decided WHERE status = 'Pending'
), all_payments AS (
    SELECT claim_id, amount_payment FROM payments
    UNION ALL
    SELECT claim_id, claim_amount FROM pending ANTI JOIN payments USING (claim_id) WHERE approved
), all_cases AS (
    SELECT claim_id FROM fraud_cases
    UNION ALL
    SELECT claim_id FROM pending ANTI JOIN fraud_cases USING (claim_id) WHERE suspect
)
SELECT claim_id,
       if(c.status = 'Pending', new_status, c.status) AS status,
       if(c.status = 'Pending', TIMESTAMP '2024-07-01 00:00:00', c.resolution_date) AS resolution_date,
       (SELECT count(*) FROM all_payments WHERE claim_id = c.claim_id) AS payment_count,
       (SELECT sum(amount_payment) FROM all_payments WHERE claim_id = c.claim_id) AS paid_total,
       (SELECT count(*) FROM all_cases WHERE claim_id = c.claim_id) AS case_count
FROM decided c
