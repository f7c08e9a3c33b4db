WITH judged AS (
    SELECT *, len(broken_rules) + (count(*) OVER (PARTITION BY transaction_id) > 1)::INTEGER
                  + ((txn_day < opened_on) IS TRUE)::INTEGER AS raised
    FROM feed
)
SELECT segment, category, count(*) AS total_transactions, sum(signed_amount) AS net_revenue,
       sum(raised)::BIGINT AS exception_count, exception_count / total_transactions AS exception_rate,
       1 - exception_rate AS data_quality_score
FROM judged
GROUP BY segment, category
