WITH usual AS (
    SELECT customer_id, transaction_type,
           sum(amount)::DOUBLE / count(*) AS mean,
           median((amount * 100)::BIGINT) AS median_cents,
           (sum(amount) * 100)::HUGEINT > (2 * median_cents)::HUGEINT * count(*) AS skewed
    FROM bank_transactions
    WHERE transaction_type IN ('Deposit', 'Withdrawal') AND customer_id IS NOT NULL AND amount IS NOT NULL
      AND transaction_date >= DATE '2024-01-01'
    GROUP BY customer_id, transaction_type
), messages AS (
    SELECT DISTINCT message_id, transaction_id, customer_id, transaction_type,
           try_cast(trim(amount, ' ') AS DECIMAL(38, 2)) AS value
    FROM transaction_feed
    WHERE regexp_full_match(trim(amount, ' '), '[+-]?[0-9]+([.][0-9]+)?')
)
SELECT messages.* EXCLUDE (value), try_cast(value AS DECIMAL(12, 2)) AS amount, median_cents / 100 AS median_amount
FROM messages
JOIN usual USING (customer_id, transaction_type)
WHERE (amount * 100)::BIGINT > 2 * median_cents
