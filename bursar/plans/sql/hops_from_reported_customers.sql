WITH RECURSIVE links AS (
    SELECT customer_id AS src, destination_customer AS dst, sum(amount) AS amount
    FROM bank_transactions
    WHERE transaction_type = 'Transfer' AND customer_id <> destination_customer
    GROUP BY ALL
), reached (customer_id, hops, nearest_source) USING KEY (customer_id) AS (
    SELECT DISTINCT customer_id, 0, customer_id
    FROM suspicious_activity
    WHERE customer_id IS NOT NULL AND report_date >= DATE '2024-01-01'
    UNION ALL
    SELECT dst, min(hops) + 1, min(nearest_source)
    FROM reached
    JOIN links ON src = customer_id
    WHERE dst NOT IN (SELECT customer_id FROM recurring.reached)
    GROUP BY dst
)
FROM reached
