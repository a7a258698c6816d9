SELECT date_trunc('month', claim_date)::DATE AS claim_month, status, count(*) AS claim_count,
       avg(duration) AS avg_days, quantile_cont(duration, 0.5) AS median_days,
       quantile_cont(duration, 0.9) AS p90_days, max(duration)::INT AS max_days
FROM (SELECT *, resolution_date::DATE - claim_date AS duration FROM claims)
WHERE status IS NOT NULL AND duration >= 0
GROUP BY ALL
