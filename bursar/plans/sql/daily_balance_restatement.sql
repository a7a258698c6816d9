WITH messages AS (
    SELECT DISTINCT * REPLACE (
        nullif(trim(amount, ' '), '') AS amount,
        nullif(trim(transaction_date, ' '), '') AS transaction_date,
        nullif(transaction_type, '') AS transaction_type,
        nullif(location, '') AS location
    )
    FROM transaction_feed
), checked AS (
    SELECT *,
           if(regexp_full_match(amount, '[+-]?[0-9]+([.][0-9]+)?'), try_cast(amount AS DECIMAL(38, 2)), NULL) AS value,
           if(regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND transaction_date >= '0001',
              try_cast(transaction_date AS DATE), NULL) AS day,
           CASE WHEN transaction_id IS NULL THEN 'no_key'
                WHEN amount IS NOT NULL AND (value IS NULL OR abs(value) >= 10000000000) THEN 'bad_amount'
                WHEN transaction_date IS NOT NULL AND day IS NULL THEN 'bad_date'
                WHEN length(transaction_type) > 20 THEN 'too_long'
                WHEN customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM bank_customers)
                    THEN 'no_customer'
                WHEN transaction_id IN (SELECT transaction_id FROM bank_transactions) THEN 'already_loaded'
           END AS fault
    FROM messages
), extended AS (
    SELECT customer_id, transaction_type, amount, transaction_date FROM bank_transactions
    UNION ALL
    SELECT customer_id, transaction_type, value, day
    FROM checked
    WHERE fault IS NULL AND customer_id IS NOT NULL AND day IS NOT NULL
    QUALIFY message_id = min(message_id) OVER (PARTITION BY transaction_id)
), stored AS (
    SELECT *, sum(net_change) OVER (PARTITION BY customer_id ORDER BY balance_date) AS closing_balance
    FROM (
        SELECT customer_id, transaction_date AS balance_date, count(*) AS transaction_count,
               coalesce(sum(if(transaction_type = 'Deposit', amount, -amount)), 0) AS net_change
        FROM bank_transactions
        WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
        GROUP BY ALL
    )
), restated AS (
    SELECT *, sum(net_change) OVER (PARTITION BY customer_id ORDER BY balance_date) AS closing_balance
    FROM (
        SELECT customer_id, transaction_date AS balance_date, count(*) AS transaction_count,
               coalesce(sum(if(transaction_type = 'Deposit', amount, -amount)), 0) AS net_change
        FROM extended
        WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
        GROUP BY ALL
    )
)
SELECT customer_id, balance_date, stored.closing_balance AS old_balance, restated.closing_balance AS new_balance,
       if(old_balance IS NULL, 'inserted', 'updated') AS merge_action
FROM restated
LEFT JOIN stored USING (customer_id, balance_date)
WHERE old_balance IS DISTINCT FROM new_balance
