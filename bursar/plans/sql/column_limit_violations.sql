WITH sizes (table_name, column_name, row_id, actual_size, allowed_size) AS (
    SELECT 'bank_customers', 'full_name', customer_id, length(full_name), 100 FROM bank_customers
    UNION ALL
    SELECT 'bank_customers', 'account_type', customer_id, length(account_type), 20 FROM bank_customers
    UNION ALL
    SELECT 'bank_transactions', 'transaction_type', transaction_id, length(transaction_type), 20 FROM bank_transactions
    UNION ALL
    SELECT 'transaction_feed', 'transaction_type', message_id, length(transaction_type), 20 FROM transaction_feed
    UNION ALL
    SELECT 'suspicious_activity', 'description', activity_id, length(description), 255 FROM suspicious_activity
    UNION ALL
    SELECT 'suspicious_transactions', 'reason', suspicious_id, length(reason), 255 FROM suspicious_transactions
    UNION ALL
    SELECT 'policies', 'policy_status', policy_id, length(policy_status), 50 FROM policies
    UNION ALL
    SELECT 'claims', 'status', claim_id, length(status), 20 FROM claims
    UNION ALL
    SELECT 'transaction_feed', 'amount', message_id,
           length(ltrim((split_part(digits, '.', 1)::BIGNUM
                         + if(split_part(digits, '.', 2) >= '995', 1, 0)::BIGNUM)::VARCHAR, '0')), 10
    FROM (
        SELECT message_id, nullif(regexp_extract(amount, '^ *[+-]?([0-9]+([.][0-9]+)?) *$', 1), '') AS digits
        FROM transaction_feed
    )
)
SELECT DISTINCT * REPLACE (actual_size::INT AS actual_size)
FROM sizes
WHERE actual_size > allowed_size
