SELECT 'fact' AS stage, count(*) AS txn_count, coalesce(sum(signed_amount), 0) AS net_revenue FROM feed
UNION ALL SELECT 'bad_date', count(*), coalesce(sum(signed_amount), 0) FROM feed WHERE date IS NULL
UNION ALL SELECT 'monthly_view', count(*), coalesce(sum(signed_amount), 0) FROM dated
UNION ALL SELECT 'orphan', count(*), coalesce(sum(signed_amount), 0) FROM dated WHERE account_key + merchant_key IS NULL
UNION ALL SELECT 'daily_view', count(*), coalesce(sum(signed_amount), 0) FROM resolved
