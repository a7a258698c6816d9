WITH usual AS (
    SELECT customer_id, transaction_type,
           sum(amount)::DOUBLE / count(*) AS mean,
           median((amount * 100)::BIGINT) AS median_cents,
           (sum(amount) * 100)::HUGEINT > (2 * median_cents)::HUGEINT * count(*) AS skewed
    FROM bank_transactions
    WHERE transaction_type IN ('Deposit', 'Withdrawal') AND customer_id IS NOT NULL AND amount IS NOT NULL
      AND transaction_date >= DATE '2024-01-01'
    GROUP BY customer_id, transaction_type
)
SELECT transaction_id, customer_id, transaction_type, amount, median_cents / 100 AS median_amount
FROM bank_transactions
JOIN usual USING (customer_id, transaction_type)
WHERE transaction_date >= DATE '2024-01-01' AND (amount * 100)::BIGINT > 2 * median_cents
