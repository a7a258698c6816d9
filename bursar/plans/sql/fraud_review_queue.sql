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
           count(*) FILTER (is_cross_country AND transaction_type = 'Withdrawal') AS cross_country_withdrawals,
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
), rated AS (
    SELECT counts.*, is_vip, skewed,
           cross_country_withdrawals > 1 OR duplicate_transactions > 2 OR self_transfers > 0 AS high
    FROM bank_customers
    JOIN counts USING (customer_id)
    LEFT JOIN (FROM usual WHERE transaction_type = 'Withdrawal') USING (customer_id)
)
SELECT customer_id,
       row_number() OVER (ORDER BY high DESC, duplicate_transactions DESC, is_vip DESC NULLS LAST, customer_id)
           AS queue_position,
       if(high, 'High Risk', 'Moderate Risk') AS risk_level,
       cross_country_withdrawals, duplicate_transactions, self_transfers
FROM rated
WHERE high OR skewed
