WITH pointers (child_table, child_column, parent, id) AS (
    SELECT 'bank_transactions', 'customer_id', 'bank_customers', customer_id FROM bank_transactions
    UNION ALL
    SELECT 'account_balance', 'customer_id', 'bank_customers', customer_id FROM account_balance
    UNION ALL
    SELECT 'evaluates', 'customer_id', 'bank_customers', customer_id FROM evaluates
    UNION ALL
    SELECT 'suspicious_activity', 'customer_id', 'bank_customers', customer_id FROM suspicious_activity
    UNION ALL
    SELECT 'claims', 'customer_id', 'bank_customers', customer_id FROM claims
    UNION ALL
    SELECT 'bank_transactions', 'destination_customer', 'bank_customers', destination_customer FROM bank_transactions
    UNION ALL
    SELECT 'suspicious_transactions', 'transaction_id', 'bank_transactions', transaction_id FROM suspicious_transactions
    UNION ALL
    SELECT 'claims', 'policy_id', 'policies', policy_id FROM claims
    UNION ALL
    SELECT 'payments', 'claim_id', 'claims', claim_id FROM payments
    UNION ALL
    SELECT 'fraud_cases', 'claim_id', 'claims', claim_id FROM fraud_cases
    UNION ALL
    SELECT 'claim_requests', 'claim_id', 'claims', claim_id FROM claim_requests
), targets (parent, id) AS (
    SELECT 'bank_customers', customer_id FROM bank_customers
    UNION ALL SELECT 'bank_transactions', transaction_id FROM bank_transactions
    UNION ALL SELECT 'policies', policy_id FROM policies
    UNION ALL SELECT 'claims', claim_id FROM claims
)
SELECT child_table, child_column, id AS missing_id, count(*) AS row_count
FROM pointers
ANTI JOIN targets USING (parent, id)
WHERE id IS NOT NULL
GROUP BY ALL
