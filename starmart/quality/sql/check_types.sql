SELECT 'fact_transaction' AS table_name, 'transaction_id' AS column_name, 'max_length' AS constraint_type,
       count(*) AS violations
FROM txn_feed WHERE length(transaction_id) > 20
UNION ALL SELECT 'dim_account', 'account_id', 'max_length', count(*) FROM accounts WHERE length(account_id) > 20
UNION ALL SELECT 'dim_account', 'region', 'max_length', count(*) FROM accounts WHERE length(region) > 40
UNION ALL SELECT 'dim_account', 'segment', 'max_length', count(*) FROM accounts WHERE length(segment) > 20
UNION ALL SELECT 'dim_merchant', 'merchant_name', 'max_length', count(*) FROM merchants WHERE length(merchant_name) > 80
UNION ALL SELECT 'dim_merchant', 'category', 'max_length', count(*) FROM merchants WHERE length(category) > 40
UNION ALL SELECT 'dim_account', 'opened_on', 'type', count(opened_on) FROM accounts ANTI JOIN valid_days ON text = opened_on
UNION ALL
SELECT 'dim_merchant', 'merchant_id', 'type', count(*) FROM merchants WHERE merchant_id NOT BETWEEN -2147483648 AND 2147483647
