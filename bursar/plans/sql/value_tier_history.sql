WITH closings AS (
    SELECT *, sum(net_change) OVER (PARTITION BY customer_id ORDER BY balance_date) AS closing_balance
    FROM (
        SELECT customer_id, transaction_date AS balance_date, count(*) AS transaction_count,
               coalesce(sum(if(transaction_type = 'Deposit', amount, -amount)), 0) AS net_change
        FROM bank_transactions
        WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
        GROUP BY ALL
    )
), changes AS (
    SELECT customer_id, balance_date AS valid_from, closing_balance AS entry_balance,
           if(closing_balance > 50000, 'High Value Customer',
              if(closing_balance >= 10000, 'Medium Value Customer', 'Low Value Customer')) AS customer_category,
           lag(customer_category) OVER (PARTITION BY customer_id ORDER BY balance_date) AS previous_category
    FROM closings
    QUALIFY customer_category IS DISTINCT FROM previous_category
)
SELECT customer_id, valid_from, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
       customer_category, previous_category, entry_balance
FROM changes
