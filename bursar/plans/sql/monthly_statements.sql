WITH months AS (
    SELECT customer_id, (DATE '2023-07-01' + to_months(unnest(range(12))::INT))::DATE AS month_start
    FROM bank_customers
), history AS (
    SELECT months.*, transaction_type, amount, transaction_date >= month_start AS in_month,
           if(transaction_type = 'Deposit', amount, -amount) AS signed_amount
    FROM months
    LEFT JOIN bank_transactions tx
        ON tx.customer_id = months.customer_id AND transaction_date <= last_day(month_start)
)
SELECT customer_id, month_start,
       coalesce(sum(signed_amount) FILTER (NOT in_month), 0) AS opening_balance,
       coalesce(sum(amount) FILTER (transaction_type = 'Deposit' AND in_month), 0) AS deposits,
       coalesce(sum(amount) FILTER (transaction_type = 'Withdrawal' AND in_month), 0) AS withdrawals,
       coalesce(sum(amount) FILTER (coalesce(transaction_type, '') NOT IN ('Deposit', 'Withdrawal') AND in_month), 0)
           AS other_debits,
       coalesce(sum(signed_amount), 0) AS closing_balance,
       count(*) FILTER (in_month) AS transaction_count
FROM history
GROUP BY ALL
