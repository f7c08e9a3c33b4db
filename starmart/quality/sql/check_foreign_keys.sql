SELECT 'fact_transaction' AS table_name, unnest(['date_key', 'account_key', 'merchant_key']) AS column_name,
       'foreign_key' AS constraint_type,
       unnest([count(date_key) - count(date), 0, 0]) AS violations,
       count(*) - unnest([count(date_key), count(account_key), count(merchant_key)]) AS null_keys
FROM feed
