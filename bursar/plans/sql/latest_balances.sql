WITH running AS (
    SELECT transaction_id, customer_id, transaction_date,
           if(transaction_type = 'Deposit', amount, -amount) AS signed_amount,
           sum(signed_amount) OVER (PARTITION BY customer_id ORDER BY transaction_date NULLS LAST, transaction_id)
               AS balance
    FROM bank_transactions
    WHERE customer_id IS NOT NULL
), latest AS (
    SELECT transaction_id, customer_id, transaction_date, balance AS latest_balance
    FROM running
    QUALIFY transaction_date = max(transaction_date) OVER (PARTITION BY customer_id)
)
FROM latest
