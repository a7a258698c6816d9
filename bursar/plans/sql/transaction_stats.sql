WITH usual AS (
    SELECT customer_id, transaction_type,
           sum(amount)::DOUBLE / count(*) AS mean,
           median((amount * 100)::BIGINT) AS median_cents,
           (sum(amount) * 100)::HUGEINT > (2 * median_cents)::HUGEINT * count(*) AS skewed
    FROM bank_transactions
    WHERE transaction_type IN ('Deposit', 'Withdrawal') AND customer_id IS NOT NULL AND amount IS NOT NULL
      AND transaction_date >= DATE '2024-01-01'
    GROUP BY customer_id, transaction_type
), stats AS (
    SELECT customer_id,
           paid_in.mean AS avg_deposit, paid_in.median_cents / 100 AS median_deposit,
           paid_out.mean AS avg_withdrawal, paid_out.median_cents / 100 AS median_withdrawal,
           coalesce(paid_out.skewed, false) AS skewed_withdrawals
    FROM (FROM usual WHERE transaction_type = 'Deposit') paid_in
    FULL JOIN (FROM usual WHERE transaction_type = 'Withdrawal') paid_out USING (customer_id)
)
FROM stats
