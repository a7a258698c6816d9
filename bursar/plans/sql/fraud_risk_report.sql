WITH signals AS (
    SELECT *,
           EXISTS (FROM bank_transactions twin
                   WHERE twin.transaction_id <> tx.transaction_id AND twin.customer_id = tx.customer_id
                     AND twin.transaction_date = tx.transaction_date AND twin.amount = tx.amount) AS is_duplicate,
           EXISTS (FROM bank_transactions cash
                   WHERE cash.location <> tx.location AND cash.customer_id = tx.customer_id
                     AND cash.transaction_date = tx.transaction_date AND cash.transaction_type = 'Withdrawal')
               AS is_cross_country,
           coalesce(transaction_type = 'Transfer' AND destination_customer = customer_id, false) AS is_self_transfer
    FROM bank_transactions tx
), counts AS (
    SELECT customer_id,
           count(*) FILTER (is_cross_country) AS cross_country_withdrawals,
           count(*) FILTER (is_duplicate) AS duplicate_transactions,
           count(*) FILTER (is_self_transfer) AS self_transfers
    FROM signals
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
), usual AS (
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
), running AS (
    SELECT transaction_id, customer_id, transaction_date,
           if(transaction_type = 'Deposit', amount, -amount) AS signed_amount,
           sum(signed_amount) OVER (PARTITION BY customer_id ORDER BY transaction_date NULLS LAST, transaction_id)
               AS balance
    FROM bank_transactions
    WHERE customer_id IS NOT NULL
), latest AS (
    SELECT transaction_id, customer_id, transaction_date, balance AS latest_balance
    FROM running
    QUALIFY transaction_date = max(transaction_date) OVER (PARTITION BY customer_id)
)
SELECT bank_customers.*, avg_deposit, median_deposit, avg_withdrawal, median_withdrawal, latest_balance,
       counts.* EXCLUDE (customer_id),
       if(cross_country_withdrawals > 1 OR duplicate_transactions > 2 OR self_transfers > 0,
          'High Risk', if(skewed_withdrawals, 'Moderate Risk', 'Low Risk')) AS risk_level
FROM bank_customers
LEFT JOIN stats USING (customer_id)
LEFT JOIN counts USING (customer_id)
LEFT JOIN latest USING (customer_id)
ORDER BY risk_level DESC, duplicate_transactions DESC NULLS FIRST, is_vip DESC NULLS FIRST
