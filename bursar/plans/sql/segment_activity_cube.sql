SELECT grouping(country, account_type, is_vip)::INT AS rolled_up, country, account_type, is_vip,
       count(DISTINCT c.customer_id) AS customer_count,
       count(DISTINCT tx.customer_id) AS active_customers,
       coalesce(sum(amount) FILTER (transaction_type = 'Deposit'), 0) AS total_deposits,
       coalesce(sum(amount) FILTER (transaction_type = 'Withdrawal'), 0) AS total_withdrawals
FROM bank_customers c
LEFT JOIN bank_transactions tx ON tx.customer_id = c.customer_id AND transaction_date >= DATE '2023-07-01'
GROUP BY CUBE (country, account_type, is_vip)
HAVING customer_count > 0
