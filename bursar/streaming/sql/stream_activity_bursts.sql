WITH messages AS (
    SELECT *, lag(sent_at) OVER (PARTITION BY customer_id ORDER BY sent_at) AS previous
    FROM (SELECT DISTINCT * FROM transaction_feed WHERE customer_id IS NOT NULL)
), bursts AS (
    SELECT *,
           max(if(sent_at <= previous + INTERVAL 30 MINUTE, NULL, sent_at))
               OVER (PARTITION BY customer_id ORDER BY sent_at) AS first_sent
    FROM messages
)
SELECT customer_id, first_sent, max(sent_at) AS last_sent, count(*) AS message_count,
       count(DISTINCT nullif(location, '')) AS location_count
FROM bursts
GROUP BY ALL
HAVING message_count >= 3
