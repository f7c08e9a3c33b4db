WITH loaded AS (
    SELECT *, date IS NOT NULL AND account_key IS NOT NULL AND merchant_key IS NOT NULL AS is_resolved
    FROM (SELECT 1 AS refresh_no, * FROM early_feed UNION ALL BY NAME SELECT 2 AS refresh_no, * FROM feed)
), objects AS (
    SELECT refresh_no, unnest([
        ('dim_date', if(refresh_no = 1, (SELECT count(*) FROM early_calendar), (SELECT count(*) FROM calendar)), NULL),
        ('dim_account', (SELECT count(*) FROM accounts), NULL),
        ('dim_merchant', (SELECT count(*) FROM merchants), NULL),
        ('fact_transaction', count(transaction_id), sum(signed_amount)),
        ('stg_transactions', count(transaction_id), NULL),
        ('dq_exceptions', coalesce(sum(len(broken_rules)), 0)::BIGINT, NULL),
        ('vw_dq_exceptions', list_unique(flatten(list(broken_rules))), NULL),
        ('vw_monthly_kpi', count(DISTINCT date_trunc('month', date)), sum(signed_amount) FILTER (date IS NOT NULL)),
        ('vw_daily_spend', count(DISTINCT (date, region, category)) FILTER (is_resolved),
         sum(signed_amount) FILTER (is_resolved))
    ]) AS figures
    FROM (VALUES (1), (2)) refreshes (refresh_no) LEFT JOIN loaded USING (refresh_no)
    GROUP BY refresh_no
)
SELECT refresh_no, figures[1] AS object_name, figures[2]::BIGINT AS row_count, figures[3] AS net_total FROM objects
