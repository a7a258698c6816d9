SELECT claims.*, insured_amount, policy_status
FROM claims
LEFT JOIN policies USING (policy_id)
