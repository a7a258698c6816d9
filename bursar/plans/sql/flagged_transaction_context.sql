WITH in_order AS (
    SELECT transaction_id, customer_id, transaction_date,
           coalesce(sum(if(transaction_type = 'Deposit', amount, -amount))
                        OVER (by_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS balance_before,
           (transaction_date - lag(transaction_date) OVER by_time)::INT AS days_since_previous
    FROM bank_transactions
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
    WINDOW by_time AS (PARTITION BY customer_id ORDER BY transaction_date, transaction_id)
), flags AS (
    SELECT transaction_id, count(*) AS flag_count FROM suspicious_transactions GROUP BY ALL
)
SELECT transaction_id, customer_id, transaction_date, flag_count, balance_before, days_since_previous,
       (SELECT score FROM evaluates e
        WHERE e.customer_id = in_order.customer_id AND score IS NOT NULL AND evaluation_date <= transaction_date
        ORDER BY evaluation_date DESC, evaluator_id DESC LIMIT 1) AS score
FROM in_order
JOIN flags USING (transaction_id)
