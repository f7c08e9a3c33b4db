WITH stage_rows AS (
    SELECT 1 AS step, signed_amount, len(broken_rules) AS raised FROM early_feed
    UNION ALL SELECT 2, signed_amount, len(broken_rules) FROM feed
    UNION ALL SELECT 3, signed_amount, len(broken_rules) FROM corrected_feed
    UNION ALL
    SELECT 4, signed_amount,
           len(broken_rules) - ((account_key IS NULL AND account_id IN (SELECT account_id FROM account_updates)) IS TRUE)::INTEGER
    FROM corrected_feed
), stages AS (
    SELECT step, stage, count(raised) AS fact_rows, sum(signed_amount) AS net_revenue,
           coalesce(sum(raised), 0)::BIGINT AS exception_count, 1000 * exception_count <= 35 * fact_rows AS published
    FROM (VALUES (1, 'refresh'), (2, 'load'), (3, 'merge'), (4, 'repair')) steps (step, stage)
    LEFT JOIN stage_rows USING (step)
    GROUP BY step, stage
)
SELECT * EXCLUDE step, coalesce(arg_max(fact_rows, step) FILTER (published) OVER (ORDER BY step), 0) AS visible_fact_rows
FROM stages
