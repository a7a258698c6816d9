WITH customers AS (
    FROM bank_customers WHERE NOT coalesce(length(full_name) > 100 OR length(account_type) > 20, false)
), loaded AS (
    SELECT * REPLACE (nullif(location, '') AS location), false AS posted
    FROM bank_transactions
    WHERE coalesce(length(transaction_type), 0) <= 20
      AND (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM customers))
), messages AS (
    SELECT *,
           nullif(trim(amount, ' '), '') AS amount_text,
           nullif(trim(transaction_date, ' '), '') AS date_text,
           if(regexp_full_match(amount_text, '[+-]?[0-9]+([.][0-9]+)?'), try_cast(amount_text AS DECIMAL(38, 2)), NULL)
               AS value,
           if(regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date_text >= '0001',
              try_cast(date_text AS DATE), NULL) AS day
    FROM transaction_feed
), ledger AS (
    FROM loaded
    UNION ALL
    SELECT transaction_id, customer_id, transaction_type, value, day, nullif(location, ''), destination_customer, true
    FROM messages
    WHERE transaction_id IS NOT NULL AND transaction_id NOT IN (SELECT transaction_id FROM loaded)
      AND (amount_text IS NULL OR abs(value) < 10000000000) AND (date_text IS NULL OR day IS NOT NULL)
      AND coalesce(length(transaction_type), 0) <= 20
      AND (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM customers))
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY message_id) = 1
), signals AS (
    SELECT *,
           sum(amount) FILTER (transaction_type = 'Deposit') OVER same_day > 5000
               AND sum(amount) FILTER (transaction_type = 'Withdrawal') OVER same_day > 5000 AS on_large_day,
           EXISTS (FROM ledger cash
                   WHERE cash.location <> tx.location AND cash.customer_id = tx.customer_id
                     AND cash.transaction_date = tx.transaction_date AND cash.transaction_type = 'Withdrawal')
               AS is_cross_country,
           EXISTS (FROM ledger twin
                   WHERE twin.transaction_id <> tx.transaction_id AND twin.customer_id = tx.customer_id
                     AND twin.transaction_date = tx.transaction_date AND twin.amount = tx.amount) AS is_duplicate,
           if(transaction_type = 'Withdrawal' AND transaction_date >= DATE '2024-03-01', (amount * 100)::BIGINT, NULL)
               AS cents
    FROM ledger tx
    WINDOW same_day AS (PARTITION BY customer_id, transaction_date)
), figures AS (
    SELECT customer_id,
           count(*) FILTER (posted) AS posted_rows,
           count(*) AS ledger_rows,
           sum(if(transaction_type = 'Deposit', amount, 0))
               FILTER (transaction_date >= DATE '2023-09-01') AS total_deposits,
           sum(if(transaction_type = 'Withdrawal', amount, 0))
               FILTER (transaction_date >= DATE '2023-09-01') AS total_withdrawals,
           sum(if(transaction_type = 'Deposit', amount, -amount)) AS final_balance,
           count(DISTINCT transaction_date) FILTER (on_large_day) AS large_days,
           count(*) FILTER (is_cross_country) AS cross_country_withdrawals,
           count(*) FILTER (is_duplicate) AS duplicate_transactions,
           count(*) FILTER (transaction_type = 'Transfer' AND destination_customer = customer_id) AS self_transfers,
           sum(cents) > (2 * median(cents))::HUGEINT * count(cents) AS skewed
    FROM signals
    GROUP BY customer_id
)
SELECT customer_id,
       coalesce(posted_rows, 0) AS posted_transactions,
       coalesce(ledger_rows, 0) AS ledger_transactions,
       total_deposits, total_withdrawals, final_balance,
       if(final_balance > 50000, 'High Value Customer',
          if(final_balance >= 10000, 'Medium Value Customer', 'Low Value Customer')) AS customer_category,
       coalesce(large_days, 0) AS suspicious_activity_count,
       cross_country_withdrawals, duplicate_transactions, self_transfers,
       if(cross_country_withdrawals > 1 OR duplicate_transactions > 2 OR self_transfers > 0,
          'High Risk', if(skewed, 'Moderate Risk', 'Low Risk')) AS risk_level
FROM customers
LEFT JOIN figures USING (customer_id)
