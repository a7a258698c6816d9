FROM bank_transactions tx
WHERE EXISTS (FROM bank_transactions cash
              WHERE cash.location <> tx.location AND cash.customer_id = tx.customer_id
                AND cash.transaction_date = tx.transaction_date AND cash.transaction_type = 'Withdrawal')
