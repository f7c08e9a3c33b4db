WITH active AS (
    SELECT DISTINCT account_id, segment, year, month, year * 12 + month AS position FROM dated WHERE account_key IS NOT NULL
), judged AS (
    SELECT *, NOT EXISTS (FROM active e WHERE e.account_id = a.account_id AND e.position < a.position) AS is_new,
           EXISTS (FROM active e WHERE e.account_id = a.account_id AND e.position = a.position - 1) AS is_retained
    FROM active a
)
SELECT year, month, segment, count(*) AS active_count, count(*) FILTER (is_new) AS new_count,
       count(*) FILTER (is_retained) AS retained_count, active_count - new_count - retained_count AS returning_count
FROM judged
GROUP BY year, month, segment
