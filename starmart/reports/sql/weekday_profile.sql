SELECT category, dayname(date) AS day_of_week, isodow(date) >= 6 AS is_weekend, count(*) AS txn_count,
       sum(signed_amount) AS net_revenue, count(DISTINCT date) AS trading_days,
       net_revenue::DOUBLE / trading_days AS avg_daily_net,
       count(*) / sum(count(*)) OVER (PARTITION BY category) AS txn_share
FROM dated
GROUP BY 1, 2, 3
