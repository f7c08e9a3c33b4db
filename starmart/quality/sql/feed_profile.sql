WITH profiled (column_name, is_text) AS (
    VALUES ('transaction_id', true), ('account_id', true), ('merchant_id', false),
           ('txn_date', true), ('amount', false), ('is_refund', false)
), frequencies AS (
    SELECT column_name, value, count(*) AS n
    FROM (SELECT COLUMNS(* EXCLUDE received_at)::VARCHAR FROM txn_feed)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       count(value) AS distinct_count, coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count,
       CASE WHEN is_text THEN coalesce(sum(n) FILTER (regexp_full_match(value, ' *')), 0)::BIGINT END AS blank_count,
       CASE WHEN is_text THEN max(length(value))::INTEGER END AS max_length
FROM profiled LEFT JOIN frequencies USING (column_name)
GROUP BY column_name, is_text
