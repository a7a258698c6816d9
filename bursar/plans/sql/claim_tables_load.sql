WITH checked_policies AS (
    SELECT *, CASE WHEN length(policy_status) > 50 THEN 'too_long'
              END AS fault
    FROM policies
), checked_claims AS (
    SELECT *, CASE WHEN length(status) > 20 THEN 'too_long'
                   WHEN policy_id IS NOT NULL AND policy_id NOT IN (
                       SELECT policy_id FROM checked_policies WHERE fault IS NULL) THEN 'no_parent'
              END AS fault
    FROM claims
), checked_payments AS (
    SELECT *, CASE WHEN claim_id IS NOT NULL AND claim_id NOT IN (
                       SELECT claim_id FROM checked_claims WHERE fault IS NULL) THEN 'no_parent'
              END AS fault
    FROM payments
), checked_fraud_cases AS (
    SELECT *, CASE WHEN claim_id IS NOT NULL AND claim_id NOT IN (
                       SELECT claim_id FROM checked_claims WHERE fault IS NULL) THEN 'no_parent'
              END AS fault
    FROM fraud_cases
), outcomes AS (
    SELECT 'policies' AS table_name, fault, 1 AS one FROM checked_policies
    UNION ALL SELECT 'claims', fault, 1 FROM checked_claims
    UNION ALL SELECT 'payments', fault, 1 FROM checked_payments
    UNION ALL SELECT 'fraud_cases', fault, 1 FROM checked_fraud_cases
)
SELECT table_name, count(one) AS rows_read, count(one) FILTER (fault IS NULL) AS rows_loaded,
       count(*) FILTER (fault = 'too_long') AS too_long, count(*) FILTER (fault = 'no_parent') AS no_parent
FROM (SELECT unnest(['policies', 'claims', 'payments', 'fraud_cases']) AS table_name)
LEFT JOIN outcomes USING (table_name)
GROUP BY ALL
