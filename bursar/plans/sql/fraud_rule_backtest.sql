WITH large_days AS (
    SELECT customer_id, transaction_date,
           sum(amount) FILTER (transaction_type = 'Deposit') AS daily_deposits,
           sum(amount) FILTER (transaction_type = 'Withdrawal') AS daily_withdrawals,
           count(*) AS transaction_count
    FROM bank_transactions
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
    GROUP BY ALL
    HAVING daily_deposits > 5000 AND daily_withdrawals > 5000
), signals AS (
    SELECT *,
           EXISTS (FROM bank_transactions twin
                   WHERE twin.transaction_id <> tx.transaction_id AND twin.customer_id = tx.customer_id
                     AND twin.transaction_date = tx.transaction_date AND twin.amount = tx.amount) AS is_duplicate,
           EXISTS (FROM bank_transactions cash
                   WHERE cash.location <> tx.location AND cash.customer_id = tx.customer_id
                     AND cash.transaction_date = tx.transaction_date AND cash.transaction_type = 'Withdrawal')
               AS is_cross_country,
           coalesce(transaction_type = 'Transfer' AND destination_customer = customer_id, false) AS is_self_transfer,
           EXISTS (FROM large_days d
                   WHERE d.customer_id = tx.customer_id AND d.transaction_date = tx.transaction_date)
               AS on_large_flow_day
    FROM bank_transactions tx
), labelled AS (
    SELECT EXISTS (FROM suspicious_transactions f WHERE f.transaction_id = signals.transaction_id) AS flagged,
           [if(is_duplicate, 'duplicate', NULL), if(is_cross_country, 'cross_country', NULL),
            if(is_self_transfer, 'self_transfer', NULL), if(on_large_flow_day, 'large_flow_day', NULL),
            if(is_duplicate OR is_cross_country OR is_self_transfer OR on_large_flow_day, 'any', NULL)] AS rules
    FROM signals
)
SELECT rule_name, count(flagged) AS hits, count(*) FILTER (flagged) AS flagged_hits,
       flagged_hits / nullif(hits, 0) AS hit_precision,
       flagged_hits / nullif((SELECT count(*) FROM labelled WHERE labelled.flagged), 0) AS hit_recall
FROM (SELECT unnest(['duplicate', 'cross_country', 'self_transfer', 'large_flow_day', 'any']) AS rule_name)
LEFT JOIN (SELECT unnest(rules) AS rule_name, flagged FROM labelled) USING (rule_name)
GROUP BY rule_name
