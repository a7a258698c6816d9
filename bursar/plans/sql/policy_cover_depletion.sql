WITH RECURSIVE queue AS MATERIALIZED (
    SELECT claim_id, policy_id, claim_amount, insured_amount,
           row_number() OVER (PARTITION BY policy_id ORDER BY claim_date NULLS LAST, claim_id) AS turn
    FROM claims
    JOIN policies USING (policy_id)
    WHERE claim_amount > 0 AND policy_status = 'Active' AND insured_amount IS NOT NULL
), replay AS (
    SELECT claim_id, policy_id, claim_amount, turn, claim_amount <= insured_amount AS covered,
           (insured_amount - if(covered, claim_amount, 0))::DECIMAL(10, 2) AS remaining_cover
    FROM queue
    WHERE turn = 1
    UNION ALL
    SELECT q.claim_id, q.policy_id, q.claim_amount, q.turn, q.claim_amount <= remaining_cover AS fits,
           remaining_cover - if(fits, q.claim_amount, 0)
    FROM replay
    JOIN queue q ON q.policy_id = replay.policy_id AND q.turn = replay.turn + 1
)
SELECT * EXCLUDE (turn) FROM replay
