WITH days AS (
    SELECT customer_id, transaction_date,
           coalesce(sum(amount) FILTER (transaction_type = 'Deposit'), 0) AS deposits,
           coalesce(sum(amount) FILTER (transaction_type = 'Withdrawal'), 0) AS withdrawals
    FROM bank_transactions
    WHERE transaction_type IN ('Deposit', 'Withdrawal') AND amount IS NOT NULL
    GROUP BY ALL
)
SELECT ending.customer_id, ending.transaction_date AS window_end,
       sum(inside.deposits) AS window_deposits, sum(inside.withdrawals) AS window_withdrawals,
       ending.deposits > 5000 AND ending.withdrawals > 5000 AS same_day
FROM days ending
JOIN days inside
    ON inside.customer_id = ending.customer_id AND ending.transaction_date - inside.transaction_date BETWEEN 0 AND 2
GROUP BY ALL
HAVING window_deposits > 5000 AND window_withdrawals > 5000
