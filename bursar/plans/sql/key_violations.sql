WITH keys AS (
    SELECT 'transaction_feed' AS table_name, transaction_id AS key_value, count(*) AS row_count,
           count(DISTINCT entry) AS distinct_rows
    FROM transaction_feed entry GROUP BY transaction_id
    UNION ALL
    SELECT 'payments', claim_id, count(*), count(DISTINCT entry) FROM payments entry GROUP BY claim_id
    UNION ALL
    SELECT 'fraud_cases', claim_id, count(*), count(DISTINCT entry) FROM fraud_cases entry GROUP BY claim_id
)
SELECT table_name, key_value, if(key_value IS NULL, 'null_key', 'repeated_key') AS problem, row_count, distinct_rows
FROM keys
WHERE key_value IS NULL OR row_count > 1
