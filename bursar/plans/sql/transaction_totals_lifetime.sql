SELECT customer_id,
       sum(amount) FILTER (transaction_type = 'Deposit') AS total_deposits,
       sum(amount) FILTER (transaction_type = 'Withdrawal') AS total_withdrawals,
       count(*) AS transaction_count
FROM bank_transactions
WHERE customer_id IS NOT NULL
GROUP BY ALL
