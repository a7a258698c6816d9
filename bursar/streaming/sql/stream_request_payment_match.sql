SELECT request.*, min(payment_date) AS first_payment_date, count(payment_date) AS payment_count
FROM (SELECT DISTINCT * FROM claim_requests) request
LEFT JOIN payments
    ON payments.claim_id = request.claim_id AND payment_date BETWEEN requested_at AND requested_at + INTERVAL 24 HOUR
GROUP BY ALL
