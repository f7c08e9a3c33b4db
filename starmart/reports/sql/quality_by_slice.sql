SELECT year, month, region, count(*) AS total_transactions, sum(len(broken_rules))::BIGINT AS exception_count,
       exception_count / total_transactions AS exception_rate, 1 - exception_rate AS data_quality_score,
       sum(signed_amount) AS net_revenue, sum(signed_amount) FILTER (len(broken_rules) = 0) AS clean_net_revenue
FROM feed
GROUP BY year, month, region
