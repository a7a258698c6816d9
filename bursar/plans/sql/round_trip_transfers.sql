WITH moves AS (
    FROM bank_transactions
    WHERE transaction_type = 'Transfer' AND customer_id <> destination_customer
      AND amount > 0 AND transaction_date IS NOT NULL
)
SELECT sent.transaction_id, sent.customer_id, sent.destination_customer, sent.amount,
       first(back.transaction_id ORDER BY back.transaction_date, back.transaction_id) AS return_transaction_id,
       min(back.transaction_date - sent.transaction_date)::INT AS days_to_return
FROM moves sent
JOIN moves back
    ON back.customer_id = sent.destination_customer AND back.destination_customer = sent.customer_id
   AND back.amount = sent.amount
WHERE back.transaction_date - sent.transaction_date BETWEEN 1 AND 7
   OR back.transaction_date = sent.transaction_date AND back.transaction_id > sent.transaction_id
GROUP BY ALL
