SELECT customer_id, transaction_date,
       sum(amount) FILTER (transaction_type = 'Deposit') AS daily_deposits,
       sum(amount) FILTER (transaction_type = 'Withdrawal') AS daily_withdrawals,
       count(*) AS transaction_count
FROM bank_transactions
WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY ALL
HAVING daily_deposits > 5000 AND daily_withdrawals > 5000
