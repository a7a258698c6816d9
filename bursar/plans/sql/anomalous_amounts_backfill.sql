WITH amounts AS (
    SELECT customer_id, transaction_type, date_trunc('month', transaction_date)::DATE AS month_start,
           (amount * 100)::BIGINT AS cents
    FROM bank_transactions
    WHERE transaction_type IN ('Deposit', 'Withdrawal')
      AND customer_id IS NOT NULL AND transaction_date IS NOT NULL AND amount IS NOT NULL
), baselines AS (
    SELECT judged.*, count(earlier.cents) AS baseline_count, median(earlier.cents) AS median_cents
    FROM (SELECT DISTINCT customer_id, transaction_type, month_start FROM amounts) judged
    LEFT JOIN amounts earlier
        ON earlier.customer_id = judged.customer_id AND earlier.transaction_type = judged.transaction_type
       AND earlier.month_start < judged.month_start AND earlier.month_start >= judged.month_start - INTERVAL 6 MONTH
    GROUP BY ALL
)
SELECT customer_id, transaction_type, month_start, count(*) AS transaction_count,
       baseline_count, median_cents / 100 AS baseline_median,
       count(*) FILTER (cents > 2 * median_cents) AS anomaly_count
FROM amounts
JOIN baselines USING (customer_id, transaction_type, month_start)
GROUP BY ALL
