WITH checked_bank_customers AS (
    SELECT *, CASE WHEN length(full_name) > 100 OR length(account_type) > 20 THEN 'too_long'
              END AS fault
    FROM bank_customers
), checked_bank_transactions AS (
    SELECT *, CASE WHEN length(transaction_type) > 20 THEN 'too_long'
                   WHEN customer_id IS NOT NULL AND customer_id NOT IN (
                       SELECT customer_id FROM checked_bank_customers WHERE fault IS NULL) THEN 'no_parent'
              END AS fault
    FROM bank_transactions
), checked_account_balance AS (
    SELECT *, CASE WHEN customer_id IS NOT NULL AND customer_id NOT IN (
                       SELECT customer_id FROM checked_bank_customers WHERE fault IS NULL) THEN 'no_parent'
              END AS fault
    FROM account_balance
), checked_evaluates AS (
    SELECT *, CASE WHEN customer_id IS NOT NULL AND customer_id NOT IN (
                       SELECT customer_id FROM checked_bank_customers WHERE fault IS NULL) THEN 'no_parent'
              END AS fault
    FROM evaluates
), checked_suspicious_activity AS (
    SELECT *, CASE WHEN length(description) > 255 THEN 'too_long'
                   WHEN customer_id IS NOT NULL AND customer_id NOT IN (
                       SELECT customer_id FROM checked_bank_customers WHERE fault IS NULL) THEN 'no_parent'
              END AS fault
    FROM suspicious_activity
), checked_suspicious_transactions AS (
    SELECT *, CASE WHEN length(reason) > 255 THEN 'too_long'
                   WHEN transaction_id IS NOT NULL AND transaction_id NOT IN (
                       SELECT transaction_id FROM checked_bank_transactions WHERE fault IS NULL) THEN 'no_parent'
              END AS fault
    FROM suspicious_transactions
), outcomes AS (
    SELECT 'bank_customers' AS table_name, fault, 1 AS one FROM checked_bank_customers
    UNION ALL SELECT 'bank_transactions', fault, 1 FROM checked_bank_transactions
    UNION ALL SELECT 'account_balance', fault, 1 FROM checked_account_balance
    UNION ALL SELECT 'evaluates', fault, 1 FROM checked_evaluates
    UNION ALL SELECT 'suspicious_activity', fault, 1 FROM checked_suspicious_activity
    UNION ALL SELECT 'suspicious_transactions', fault, 1 FROM checked_suspicious_transactions
)
SELECT table_name, count(one) AS rows_read, count(one) FILTER (fault IS NULL) AS rows_loaded,
       count(*) FILTER (fault = 'too_long') AS too_long, count(*) FILTER (fault = 'no_parent') AS no_parent
FROM (SELECT unnest(['bank_customers', 'bank_transactions', 'account_balance', 'evaluates',
                     'suspicious_activity', 'suspicious_transactions']) AS table_name)
LEFT JOIN outcomes USING (table_name)
GROUP BY ALL
