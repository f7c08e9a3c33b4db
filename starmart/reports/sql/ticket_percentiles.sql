WITH sorted AS (
    SELECT year, category, count(*) AS n, list(amount ORDER BY amount) AS amounts FROM dated WHERE is_purchase GROUP BY ALL
)
SELECT year, category, n AS purchase_count,
       amounts[ceil(0.5 * n)::BIGINT] AS p50, amounts[ceil(0.9 * n)::BIGINT] AS p90, amounts[ceil(0.99 * n)::BIGINT] AS p99
FROM sorted
