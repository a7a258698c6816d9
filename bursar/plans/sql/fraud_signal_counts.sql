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
)
FROM counts
