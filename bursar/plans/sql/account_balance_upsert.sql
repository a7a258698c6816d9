WITH changes AS (
    SELECT customer_id, coalesce(sum(if(transaction_type = 'Deposit', amount, -amount)), 0) AS change
    FROM bank_transactions
    JOIN bank_customers USING (customer_id)
    LEFT JOIN account_balance USING (customer_id)
    WHERE transaction_date <= DATE '2024-06-30' AND (last_update IS NULL OR transaction_date > last_update)
    GROUP BY ALL
)
SELECT customer_id,
       if(change IS NULL, stored.balance, coalesce(stored.balance, 0) + change) AS balance,
       if(change IS NULL, stored.last_update, DATE '2024-06-30') AS last_update,
       if(change IS NULL, 'unchanged', if(stored.customer_id IS NULL, 'inserted', 'updated')) AS merge_action
FROM account_balance stored
FULL JOIN changes USING (customer_id)
