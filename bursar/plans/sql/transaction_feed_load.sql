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
), judged AS (
    SELECT *,
           coalesce(fault, if(message_id = min(message_id) OVER (PARTITION BY transaction_id, fault),
                              'loaded', 'repeated_key')) AS outcome
    FROM checked
)
SELECT message_id, transaction_id, outcome,
       if(outcome = 'loaded', value, NULL)::DECIMAL(12, 2) AS amount,
       if(outcome = 'loaded', day, NULL) AS transaction_date
FROM judged
