WITH marked AS (
    SELECT *,
           coalesce(transaction_date < DATE '2023-07-01'
                    AND transaction_date < max(transaction_date) OVER (PARTITION BY customer_id), false) AS archived
    FROM bank_transactions
    WHERE customer_id IS NOT NULL
), signals AS (
    SELECT *,
           sum(amount) FILTER (transaction_type = 'Deposit') OVER same_day > 5000
               AND sum(amount) FILTER (transaction_type = 'Withdrawal') OVER same_day > 5000 AS on_large_day,
           EXISTS (FROM marked cash
                   WHERE cash.location <> tx.location AND cash.customer_id = tx.customer_id
                     AND cash.transaction_date = tx.transaction_date AND cash.transaction_type = 'Withdrawal')
               AS is_cross_country,
           EXISTS (FROM marked twin
                   WHERE twin.transaction_id <> tx.transaction_id AND twin.customer_id = tx.customer_id
                     AND twin.transaction_date = tx.transaction_date AND twin.amount = tx.amount) AS is_duplicate
    FROM marked tx
    WINDOW same_day AS (PARTITION BY customer_id, transaction_date)
)
SELECT customer_id,
       count(*) FILTER (NOT archived) AS live_count,
       count(*) FILTER (archived) AS archived_count,
       sum(if(transaction_type = 'Deposit', amount, -amount)) FILTER (archived) AS carried_balance,
       count(DISTINCT transaction_date) FILTER (archived AND on_large_day) AS suspicious_days,
       count(*) FILTER (archived AND is_cross_country) AS cross_country_withdrawals,
       count(*) FILTER (archived AND is_duplicate) AS duplicate_transactions,
       count(*) FILTER (archived AND transaction_type = 'Transfer' AND destination_customer = customer_id)
           AS self_transfers
FROM signals
GROUP BY customer_id
