SELECT backlog_date, count(claim_id) AS open_claims, coalesce(sum(claim_amount), 0) AS open_amount,
       count(*) FILTER (backlog_date - claim_date > 90) AS over_90_days
FROM (SELECT DATE '2023-07-01' + unnest(range(366))::INT AS backlog_date)
LEFT JOIN claims ON claim_date <= backlog_date AND coalesce(resolution_date::DATE, DATE 'infinity') > backlog_date
GROUP BY ALL
