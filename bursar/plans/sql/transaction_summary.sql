SELECT customer_id,
       sum(if(transaction_type = 'Deposit', amount, 0)) AS total_deposits,
       sum(if(transaction_type = 'Withdrawal', amount, 0)) AS total_withdrawals,
       count(*) AS transaction_count
FROM bank_transactions
WHERE customer_id IS NOT NULL AND transaction_date >= DATE '2023-07-01'
GROUP BY ALL
