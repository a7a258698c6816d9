WITH RECURSIVE links AS (
    SELECT customer_id AS src, destination_customer AS dst, sum(amount) AS amount
    FROM bank_transactions
    WHERE transaction_type = 'Transfer' AND customer_id <> destination_customer
    GROUP BY ALL
), reach AS (
    SELECT src, dst FROM links
    UNION
    SELECT reach.src, links.dst FROM reach JOIN links ON links.src = reach.dst
), members AS (
    SELECT there.src AS customer_id, min(there.dst) AS group_id, count(*) AS group_size
    FROM reach there
    JOIN reach back ON back.src = there.dst AND back.dst = there.src
    GROUP BY ALL
)
SELECT sender.*, coalesce(sum(amount), 0) AS sent_within
FROM members sender
JOIN links ON src = sender.customer_id
JOIN members receiver ON receiver.customer_id = dst AND receiver.group_id = sender.group_id
GROUP BY ALL
