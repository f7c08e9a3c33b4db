WITH daily AS (
    SELECT merchant_id, date, sum(signed_amount) AS net, count(*) AS n FROM dated WHERE merchant_key IS NOT NULL GROUP BY ALL
)
SELECT d.merchant_id, d.date, d.net AS net_revenue, sum(e.net) FILTER (e.date >= d.date - 6) AS net_revenue_7d,
       sum(e.net) AS net_revenue_28d, sum(e.n)::BIGINT AS txn_count_28d
FROM daily d JOIN daily e ON e.merchant_id = d.merchant_id AND e.date BETWEEN d.date - 27 AND d.date
GROUP BY ALL
