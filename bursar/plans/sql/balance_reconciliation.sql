SELECT customer_id, balance AS stored_balance,
       coalesce(sum(if(transaction_type = 'Deposit', amount, -amount))
                    FILTER (last_update IS NULL OR transaction_date <= last_update), 0) AS ledger_balance,
       balance - ledger_balance AS difference,
       if(balance IS NULL, 'no_stored_balance', if(difference = 0, 'match', 'mismatch')) AS finding
FROM account_balance
FULL JOIN bank_transactions USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY customer_id, balance
