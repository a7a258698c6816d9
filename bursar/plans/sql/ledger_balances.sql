SELECT customer_id, sum(if(transaction_type = 'Deposit', amount, -amount)) AS final_balance
FROM bank_transactions
WHERE customer_id IS NOT NULL
GROUP BY ALL
