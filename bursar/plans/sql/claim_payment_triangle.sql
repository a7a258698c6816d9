WITH filed AS (
    SELECT claim_id, date_trunc('month', claim_date)::DATE AS claim_month
    FROM claims
    WHERE claim_date <= DATE '2024-06-30'
), cells AS (
    SELECT claim_month, unnest(generate_series(date_diff('month', claim_month, DATE '2024-06-01')))::INT AS lag_months
    FROM (SELECT DISTINCT claim_month FROM filed)
), placed AS (
    SELECT claim_month, greatest(date_diff('month', claim_month, payment_date::DATE), 0)::INT AS lag_months,
           claim_id, amount_payment
    FROM payments
    JOIN filed USING (claim_id)
    WHERE payment_date < TIMESTAMP '2024-07-01 00:00:00'
)
SELECT claim_month, lag_months, count(claim_id) AS payment_count, coalesce(sum(amount_payment), 0) AS paid,
       sum(paid) OVER (PARTITION BY claim_month ORDER BY lag_months) AS cumulative_paid
FROM cells
LEFT JOIN placed USING (claim_month, lag_months)
GROUP BY claim_month, lag_months
