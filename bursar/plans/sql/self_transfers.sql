FROM bank_transactions
WHERE transaction_type = 'Transfer' AND destination_customer = customer_id
