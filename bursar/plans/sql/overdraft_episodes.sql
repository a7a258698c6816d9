WITH closings AS (
    SELECT *, sum(net_change) OVER (PARTITION BY customer_id ORDER BY balance_date) AS closing_balance
    FROM (
        SELECT customer_id, transaction_date AS balance_date, count(*) AS transaction_count,
               coalesce(sum(if(transaction_type = 'Deposit', amount, -amount)), 0) AS net_change
        FROM bank_transactions
        WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
        GROUP BY ALL
    )
), overdrawn AS (
    SELECT *,
           min(if(closing_balance >= 0, balance_date, NULL))
               OVER (PARTITION BY customer_id ORDER BY balance_date DESC) AS recovered_on
    FROM closings
    WHERE balance_date <= DATE '2024-06-30'
    QUALIFY closing_balance < 0
)
SELECT customer_id, min(balance_date) AS start_date, recovered_on,
       (coalesce(recovered_on, DATE '2024-07-01') - start_date)::INT AS days_overdrawn,
       min(closing_balance) AS lowest_balance
FROM overdrawn
GROUP BY customer_id, recovered_on
