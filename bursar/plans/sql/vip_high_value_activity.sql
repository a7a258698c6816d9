SELECT CASE is_vip WHEN true THEN 'vip' WHEN false THEN 'regular' ELSE 'unknown' END AS vip_group,
       count(DISTINCT customer_id) AS customer_count,
       count(transaction_id) AS transaction_count,
       count(*) FILTER (amount > 5000) AS high_value_count,
       coalesce(sum(amount) FILTER (amount > 5000), 0) AS high_value_total,
       count(DISTINCT customer_id) FILTER (amount > 5000) AS high_value_customers,
       high_value_count / nullif(transaction_count, 0) AS high_value_share
FROM bank_customers
LEFT JOIN bank_transactions USING (customer_id)
GROUP BY vip_group
