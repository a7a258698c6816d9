WITH days AS (
    SELECT customer_id, transaction_date AS balance_date,
           sum(coalesce(sum(if(transaction_type = 'Deposit', amount, -amount)), 0))
               OVER (PARTITION BY customer_id ORDER BY transaction_date) AS balance
    FROM bank_transactions
    SEMI JOIN bank_customers USING (customer_id)
    WHERE transaction_date IS NOT NULL
    GROUP BY customer_id, transaction_date
)
SELECT row_number() OVER (ORDER BY balance_date, customer_id) AS record_id, customer_id, balance, balance_date
FROM days
WHERE abs(balance) < 10000000000
