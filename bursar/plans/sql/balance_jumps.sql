WITH closings AS (
    SELECT *, sum(net_change) OVER (PARTITION BY customer_id ORDER BY balance_date) AS closing_balance
    FROM (
        SELECT customer_id, transaction_date AS balance_date, count(*) AS transaction_count,
               coalesce(sum(if(transaction_type = 'Deposit', amount, -amount)), 0) AS net_change
        FROM bank_transactions
        WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
        GROUP BY ALL
    )
)
SELECT customer_id, balance_date,
       lag(balance_date) OVER by_day AS previous_date,
       coalesce(lag(closing_balance) OVER by_day, 0) AS previous_balance,
       closing_balance, closing_balance - previous_balance AS balance_change
FROM closings
WINDOW by_day AS (PARTITION BY customer_id ORDER BY balance_date)
QUALIFY abs(balance_change) > 5000
