WITH near_limit AS (
    SELECT *, transaction_date - lag(transaction_date) OVER (PARTITION BY customer_id ORDER BY transaction_date) AS gap
    FROM bank_transactions
    WHERE transaction_type = 'Deposit' AND amount BETWEEN 4000 AND 5000
      AND customer_id IS NOT NULL AND transaction_date IS NOT NULL
), runs AS (
    SELECT *,
           max(if(gap <= 3, NULL, transaction_date)) OVER (PARTITION BY customer_id ORDER BY transaction_date)
               AS first_date
    FROM near_limit
)
SELECT customer_id, first_date, max(transaction_date) AS last_date,
       count(*) AS deposit_count, sum(amount) AS deposit_total
FROM runs
GROUP BY ALL
HAVING deposit_count >= 3
