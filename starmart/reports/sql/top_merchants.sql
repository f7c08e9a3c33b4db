WITH revenue AS (
    SELECT year, region, merchant_id, merchant_name, sum(signed_amount) AS net_revenue
    FROM resolved
    WHERE amount IS NOT NULL
    GROUP BY ALL
)
SELECT year, region, (row_number() OVER (market ORDER BY net_revenue DESC, merchant_id))::INTEGER AS place,
       merchant_id, merchant_name, net_revenue,
       net_revenue::DOUBLE / nullif(sum(net_revenue) OVER market, 0)::DOUBLE AS share
FROM revenue
WINDOW market AS (PARTITION BY year, region)
QUALIFY place <= 10
