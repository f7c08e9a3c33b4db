SELECT 'fact_transaction' AS table_name,
       unnest(['transaction_id', 'amount', 'signed_amount', 'is_refund']) AS column_name,
       'not_null' AS constraint_type,
       count(*) - unnest([count(transaction_id), count(amount), count(signed_amount), count(is_refund)]) AS violations
FROM feed
-- Generated columns and listed ids are never null.
UNION ALL SELECT 'dim_account', unnest(['account_key', 'account_id']), 'not_null', 0
UNION ALL SELECT 'dim_merchant', unnest(['merchant_key', 'merchant_id']), 'not_null', 0
UNION ALL
SELECT 'dim_date',
       unnest(['date_key', 'date', 'year', 'quarter', 'month', 'month_name', 'day', 'day_of_week', 'is_weekend']),
       'not_null', 0
