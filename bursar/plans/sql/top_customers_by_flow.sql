SELECT transaction_type,
       (row_number() OVER (PARTITION BY transaction_type ORDER BY sum(amount) DESC, customer_id))::INT AS flow_rank,
       customer_id, full_name, sum(amount) AS total_amount
FROM bank_customers
JOIN bank_transactions USING (customer_id)
WHERE transaction_type IN ('Deposit', 'Withdrawal') AND amount IS NOT NULL AND transaction_date >= DATE '2023-07-01'
GROUP BY transaction_type, customer_id, full_name
QUALIFY flow_rank <= 10
