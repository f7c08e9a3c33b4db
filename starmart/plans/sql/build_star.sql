SELECT 'dim_date' AS table_name, count(*) AS row_count FROM calendar
UNION ALL SELECT 'dim_account', count(*) FROM accounts
UNION ALL SELECT 'dim_merchant', count(*) FROM merchants
UNION ALL SELECT unnest(['fact_transaction', 'stg_transactions']), count(*) FROM txn_feed
