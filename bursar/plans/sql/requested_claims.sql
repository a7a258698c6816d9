FROM claims
SEMI JOIN claim_requests USING (claim_id)
