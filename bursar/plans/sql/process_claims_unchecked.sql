WITH all_payments AS (
    SELECT claim_id, amount_payment FROM payments UNION ALL SELECT claim_id, claim_amount FROM claims
), all_cases AS (
    SELECT claim_id FROM fraud_cases UNION ALL SELECT claim_id FROM claims
)
SELECT claim_id, 'Processed' AS status, TIMESTAMP '2024-07-01 00:00:00' AS resolution_date,
       (SELECT count(*) FROM all_payments WHERE claim_id = c.claim_id) AS payment_count,
       (SELECT sum(amount_payment) FROM all_payments WHERE claim_id = c.claim_id) AS paid_total,
       (SELECT count(*) FROM all_cases WHERE claim_id = c.claim_id) AS case_count,
       (SELECT count(*) FROM claims WHERE customer_id = c.customer_id) > 3 AS frequent_claimant
FROM claims c
