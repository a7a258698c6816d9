FROM bank_transactions
WHERE transaction_date >= DATE '2023-07-01'
