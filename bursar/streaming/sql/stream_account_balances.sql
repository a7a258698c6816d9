SELECT customer_id, count(*) AS transaction_count,
       sum(if(transaction_type = 'Deposit', amount, -amount)) AS balance,
       max(transaction_date) AS last_transaction_date,
       if(balance > 50000, 'High Value Customer',
          if(balance >= 10000, 'Medium Value Customer', 'Low Value Customer')) AS customer_category
FROM bank_transactions
WHERE customer_id IS NOT NULL
GROUP BY customer_id
