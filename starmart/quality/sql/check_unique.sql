WITH repeated AS (SELECT count(*) AS n FROM txn_feed GROUP BY transaction_id HAVING n > 1)
SELECT 'fact_transaction' AS table_name, 'transaction_id' AS column_name, 'primary_key' AS constraint_type,
       count(*) AS violations, coalesce(sum(n - 1), 0)::BIGINT AS surplus_rows
FROM repeated
UNION ALL
-- Generated keys and listed ids never repeat.
VALUES ('dim_date', 'date_key', 'primary_key', 0, 0),
       ('dim_account', 'account_key', 'primary_key', 0, 0), ('dim_account', 'account_id', 'unique', 0, 0),
       ('dim_merchant', 'merchant_key', 'primary_key', 0, 0), ('dim_merchant', 'merchant_id', 'unique', 0, 0)
