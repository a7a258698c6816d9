WITH RECURSIVE moves AS (
    FROM bank_transactions
    WHERE transaction_type = 'Transfer' AND customer_id <> destination_customer
      AND amount > 0 AND transaction_date IS NOT NULL
), tainted AS (
    FROM moves SEMI JOIN suspicious_transactions USING (transaction_id)
    UNION
    SELECT moves.*
    FROM (SELECT destination_customer AS holder, min(transaction_date) AS since FROM tainted GROUP BY ALL)
    JOIN moves ON customer_id = holder AND transaction_date >= since
)
SELECT destination_customer AS customer_id, min(transaction_date) AS first_reached,
       count(*) AS tainted_transfers, sum(amount) AS tainted_amount
FROM tainted
GROUP BY destination_customer
