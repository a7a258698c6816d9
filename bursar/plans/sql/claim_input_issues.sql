FROM (
    SELECT claim_id,
           unnest([
               if(c.customer_id IS NULL, 'null_customer', if(known.customer_id IS NULL, 'unknown_customer', NULL)),
               if(c.policy_id IS NULL, 'null_policy', if(p.policy_id IS NULL, 'unknown_policy', NULL)),
               if(claim_amount IS NULL, 'null_amount', NULL),
               if(claim_date IS NULL, 'null_date', NULL),
               if(p.policy_id IS NOT NULL AND insured_amount IS NULL, 'null_cover', NULL),
               if(p.policy_id IS NOT NULL AND policy_status IS NULL, 'null_policy_status', NULL)
           ]) AS issue,
           claim_amount
    FROM claims c
    LEFT JOIN policies p ON p.policy_id = c.policy_id
    LEFT JOIN bank_customers known ON known.customer_id = c.customer_id
)
WHERE issue IS NOT NULL
