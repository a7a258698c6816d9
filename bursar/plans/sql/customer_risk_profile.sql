WITH flagged AS (
    FROM bank_transactions SEMI JOIN suspicious_transactions USING (transaction_id)
), with_case AS (
    FROM claims SEMI JOIN fraud_cases USING (claim_id)
)
SELECT customer_id,
       (SELECT score FROM evaluates
        WHERE customer_id = c.customer_id AND score IS NOT NULL AND evaluation_date IS NOT NULL
        ORDER BY evaluation_date DESC, evaluator_id DESC LIMIT 1) AS latest_score,
       (SELECT count(*) FROM suspicious_activity WHERE customer_id = c.customer_id) AS report_count,
       (SELECT max(report_date) FROM suspicious_activity WHERE customer_id = c.customer_id) AS last_report_date,
       (SELECT count(*) FROM flagged WHERE customer_id = c.customer_id) AS flagged_transactions,
       (SELECT coalesce(sum(amount), 0) FROM flagged WHERE customer_id = c.customer_id) AS flagged_amount,
       (SELECT count(*) FROM claims WHERE customer_id = c.customer_id) AS claim_count,
       (SELECT count(*) FROM with_case WHERE customer_id = c.customer_id) AS claims_with_case
FROM bank_customers c
