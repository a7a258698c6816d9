WITH closings AS (
    SELECT *, sum(net_change) OVER (PARTITION BY customer_id ORDER BY balance_date) AS closing_balance
    FROM (
        SELECT customer_id, transaction_date AS balance_date, count(*) AS transaction_count,
               coalesce(sum(if(transaction_type = 'Deposit', amount, -amount)), 0) AS net_change
        FROM bank_transactions
        WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
        GROUP BY ALL
    )
), calendar AS (
    SELECT customer_id, DATE '2024-01-01' + unnest(range(182))::INT AS day FROM bank_customers
), every_day AS (
    SELECT calendar.customer_id, coalesce(closing_balance, 0) AS balance
    FROM calendar
    ASOF LEFT JOIN closings ON closings.customer_id = calendar.customer_id AND day >= balance_date
)
SELECT customer_id, sum(balance)::DOUBLE / count(*) AS average_balance,
       min(balance) AS lowest_balance, max(balance) AS highest_balance,
       (count(*) FILTER (balance < 0))::INT AS days_overdrawn
FROM every_day
GROUP BY ALL
