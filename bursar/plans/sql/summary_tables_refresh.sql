SELECT customer_id, count(*) AS total_transactions, coalesce(sum(amount), 0) AS total_amount,
       coalesce(sum(amount) FILTER (transaction_type = 'Deposit' AND transaction_date >= DATE '2023-07-01'), 0)
           AS total_deposits,
       coalesce(sum(amount) FILTER (transaction_type = 'Withdrawal' AND transaction_date >= DATE '2023-07-01'), 0)
           AS total_withdrawals,
       DATE '2024-07-01' AS summary_date,
       greatest(abs(total_amount), abs(total_deposits), abs(total_withdrawals)) < 10000000000 AS fits
FROM bank_customers
JOIN bank_transactions USING (customer_id)
GROUP BY customer_id
