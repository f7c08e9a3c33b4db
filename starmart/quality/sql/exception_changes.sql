WITH hits AS (
    SELECT transaction_id, unnest(broken_rules) AS rule, 'before' AS side FROM feed
    UNION ALL
    SELECT transaction_id, unnest(broken_rules), 'after' FROM corrected_feed
)
SELECT transaction_id, rule,
       count(*) FILTER (side = 'before') AS before_count, count(*) FILTER (side = 'after') AS after_count,
       CASE WHEN after_count = 0 THEN 'resolved' WHEN before_count = 0 THEN 'new' ELSE 'open' END AS status
FROM hits
GROUP BY transaction_id, rule
