WITH large_days AS (
    SELECT customer_id, transaction_date,
           sum(amount) FILTER (transaction_type = 'Deposit') AS daily_deposits,
           sum(amount) FILTER (transaction_type = 'Withdrawal') AS daily_withdrawals,
           count(*) AS transaction_count
    FROM bank_transactions
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
    GROUP BY ALL
    HAVING daily_deposits > 5000 AND daily_withdrawals > 5000
)
SELECT customer_id, full_name, account_type,
       sum(if(transaction_type = 'Deposit', amount, 0))
           FILTER (transaction_date >= DATE '2023-07-01') AS total_deposits,
       sum(if(transaction_type = 'Withdrawal', amount, 0))
           FILTER (transaction_date >= DATE '2023-07-01') AS total_withdrawals,
       total_deposits - total_withdrawals AS net_difference,
       sum(if(transaction_type = 'Deposit', amount, -amount)) AS final_balance,
       if(final_balance > 50000, 'High Value Customer',
          if(final_balance >= 10000, 'Medium Value Customer', 'Low Value Customer')) AS customer_category,
       (SELECT count(*) FROM large_days d WHERE d.customer_id = c.customer_id)
           AS suspicious_activity_count
FROM bank_customers c
LEFT JOIN bank_transactions USING (customer_id)
GROUP BY customer_id, full_name, account_type
