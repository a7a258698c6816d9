WITH RECURSIVE links AS (
    SELECT customer_id AS src, destination_customer AS dst, sum(amount) AS amount
    FROM bank_transactions
    WHERE transaction_type = 'Transfer' AND customer_id <> destination_customer
    GROUP BY ALL
), both_ways AS (
    SELECT src, dst FROM links UNION SELECT dst, src FROM links
), reach AS (
    SELECT src AS origin, src AS customer_id FROM both_ways GROUP BY src HAVING src < min(dst)
    UNION
    SELECT origin, dst FROM reach JOIN both_ways ON src = customer_id WHERE origin < dst
), members AS (
    SELECT customer_id, min(origin) AS network_id,
           EXISTS (FROM suspicious_activity report WHERE report.customer_id = reach.customer_id) AS reported
    FROM reach
    GROUP BY customer_id
)
SELECT customer_id, network_id, count(*) OVER network AS network_size,
       count(*) FILTER (reported) OVER network AS reported_members
FROM members
WINDOW network AS (PARTITION BY network_id)
