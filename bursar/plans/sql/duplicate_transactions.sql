FROM bank_transactions tx
WHERE EXISTS (FROM bank_transactions twin
              WHERE twin.transaction_id <> tx.transaction_id AND twin.customer_id = tx.customer_id
                AND twin.transaction_date = tx.transaction_date AND twin.amount = tx.amount)
