SELECT filed.claim_id, customer_id, filed.claim_date,
       count(*) FILTER (other.claim_date BETWEEN filed.claim_date - INTERVAL 1 YEAR AND filed.claim_date)
           AS claims_in_year,
       claims_in_year > 3 AS frequent_at_filing,
       count(*) FILTER (other.claim_date >= DATE '2023-07-01') > 3 AS frequent_today
FROM claims filed
JOIN claims other USING (customer_id)
WHERE filed.claim_date IS NOT NULL
GROUP BY filed.claim_id, customer_id, filed.claim_date
