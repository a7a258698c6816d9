SELECT customer_id, full_name, count(*) AS transaction_count, rank() OVER (ORDER BY count(*) DESC) AS activity_rank
FROM bank_customers
JOIN bank_transactions USING (customer_id)
WHERE transaction_date >= DATE '2023-07-01'
GROUP BY customer_id, full_name
