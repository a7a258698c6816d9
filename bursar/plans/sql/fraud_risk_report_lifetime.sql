WITH large_days AS (
    SELECT customer_id, transaction_date,
           sum(amount) FILTER (transaction_type = 'Deposit') AS daily_deposits,
           sum(amount) FILTER (transaction_type = 'Withdrawal') AS daily_withdrawals,
           count(*) AS transaction_count
    FROM bank_transactions
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
    GROUP BY ALL
    HAVING daily_deposits > 5000 AND daily_withdrawals > 5000
), signals AS (
    SELECT *,
           EXISTS (FROM bank_transactions twin
                   WHERE twin.transaction_id <> tx.transaction_id AND twin.customer_id = tx.customer_id
                     AND twin.transaction_date = tx.transaction_date AND twin.amount = tx.amount) AS is_duplicate,
           EXISTS (FROM bank_transactions cash
                   WHERE cash.location <> tx.location AND cash.customer_id = tx.customer_id
                     AND cash.transaction_date = tx.transaction_date AND cash.transaction_type = 'Withdrawal')
               AS is_cross_country,
           coalesce(transaction_type = 'Transfer' AND destination_customer = customer_id, false) AS is_self_transfer,
           EXISTS (FROM large_days d
                   WHERE d.customer_id = tx.customer_id AND d.transaction_date = tx.transaction_date)
               AS on_large_flow_day
    FROM bank_transactions tx
), lifetime AS (
    SELECT customer_id, sum(if(transaction_type = 'Deposit', amount, -amount)) AS latest_balance,
           count(*) FILTER (on_large_flow_day) AS cross_country_withdrawals,
           count(*) FILTER (is_duplicate) AS duplicate_transactions,
           count(*) FILTER (is_self_transfer) AS self_transfers
    FROM bank_customers
    LEFT JOIN signals USING (customer_id)
    GROUP BY ALL
), usual AS (
    SELECT customer_id, transaction_type,
           sum(amount)::DOUBLE / count(*) AS mean,
           median((amount * 100)::BIGINT) AS median_cents,
           (sum(amount) * 100)::HUGEINT > (2 * median_cents)::HUGEINT * count(*) AS skewed
    FROM bank_transactions
    WHERE transaction_type IN ('Deposit', 'Withdrawal') AND customer_id IS NOT NULL AND amount IS NOT NULL
    GROUP BY customer_id, transaction_type
), stats AS (
    SELECT customer_id,
           paid_in.mean AS avg_deposit, paid_in.median_cents / 100 AS median_deposit,
           paid_out.mean AS avg_withdrawal, paid_out.median_cents / 100 AS median_withdrawal,
           coalesce(paid_out.skewed, false) AS skewed_withdrawals
    FROM (FROM usual WHERE transaction_type = 'Deposit') paid_in
    FULL JOIN (FROM usual WHERE transaction_type = 'Withdrawal') paid_out USING (customer_id)
)
SELECT bank_customers.*, avg_deposit, median_deposit, avg_withdrawal, median_withdrawal,
       lifetime.* EXCLUDE (customer_id),
       if(duplicate_transactions > 2,
          'High Risk', if(skewed_withdrawals, 'Moderate Risk', 'Low Risk')) AS risk_level
FROM bank_customers
JOIN lifetime USING (customer_id)
LEFT JOIN stats USING (customer_id)
