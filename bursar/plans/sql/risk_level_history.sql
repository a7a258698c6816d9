WITH signals AS (
    SELECT *,
           EXISTS (FROM bank_transactions twin
                   WHERE twin.transaction_id <> tx.transaction_id AND twin.customer_id = tx.customer_id
                     AND twin.transaction_date = tx.transaction_date AND twin.amount = tx.amount) AS is_duplicate,
           EXISTS (FROM bank_transactions cash
                   WHERE cash.location <> tx.location AND cash.customer_id = tx.customer_id
                     AND cash.transaction_date = tx.transaction_date AND cash.transaction_type = 'Withdrawal')
               AS is_cross_country,
           coalesce(transaction_type = 'Transfer' AND destination_customer = customer_id, false) AS is_self_transfer
    FROM bank_transactions tx
), dates AS (
    SELECT customer_id, (DATE '2023-08-01' + to_months(unnest(range(12))::INT))::DATE AS as_of FROM bank_customers
), known AS (
    SELECT dates.*, is_cross_country, is_duplicate, is_self_transfer,
           if(transaction_type = 'Withdrawal' AND transaction_date >= as_of - INTERVAL 6 MONTH,
              (amount * 100)::BIGINT, NULL) AS cents
    FROM dates
    LEFT JOIN signals ON signals.customer_id = dates.customer_id AND transaction_date < as_of
)
SELECT customer_id, as_of,
       count(*) FILTER (is_cross_country) AS cross_country_withdrawals,
       count(*) FILTER (is_duplicate) AS duplicate_transactions,
       count(*) FILTER (is_self_transfer) AS self_transfers,
       if(cross_country_withdrawals > 1 OR duplicate_transactions > 2 OR self_transfers > 0,
          'High Risk', if(sum(cents) > (2 * median(cents))::HUGEINT * count(cents), 'Moderate Risk', 'Low Risk'))
           AS risk_level
FROM known
GROUP BY customer_id, as_of
