SELECT activity_id, report.customer_id, report_date,
       count(transaction_id) AS transaction_count,
       coalesce(sum(amount) FILTER (transaction_type = 'Deposit'), 0) AS deposits,
       coalesce(sum(amount) FILTER (transaction_type = 'Withdrawal'), 0) AS withdrawals,
       coalesce(sum(amount) FILTER (transaction_type = 'Transfer'), 0) AS transfers,
       count(DISTINCT location) AS location_count
FROM suspicious_activity report
LEFT JOIN bank_transactions tx
    ON tx.customer_id = report.customer_id AND transaction_date BETWEEN report_date - 29 AND report_date
GROUP BY ALL
