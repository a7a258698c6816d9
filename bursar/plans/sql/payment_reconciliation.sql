WITH compared AS (
    SELECT claim_id, claims.claim_id IS NOT NULL AS recorded, claim_amount,
           coalesce(status IN ('Approved', 'Processed'), false) AS payable,
           count(payments.claim_id) AS payment_count, sum(amount_payment) AS paid_total
    FROM claims
    FULL JOIN payments USING (claim_id)
    WHERE claim_id IS NOT NULL
    GROUP BY ALL
)
SELECT claim_id,
       CASE WHEN NOT recorded THEN 'unknown_claim'
            WHEN payment_count > 0 AND NOT payable THEN 'not_payable'
            WHEN payment_count = 0 AND payable THEN 'unpaid'
            WHEN payment_count > 1 THEN 'paid_repeatedly'
            WHEN payment_count = 1 AND paid_total IS DISTINCT FROM claim_amount THEN 'wrong_amount'
       END AS finding,
       claim_amount, payment_count, paid_total
FROM compared
WHERE finding IS NOT NULL
