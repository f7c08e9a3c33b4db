SELECT transaction_id, rule, severity FROM exceptions
UNION ALL
SELECT transaction_id, 'before_account_opened', 'warning' FROM feed WHERE txn_day < opened_on
UNION ALL
SELECT transaction_id, 'repeated_transaction_id', 'error' FROM feed
QUALIFY count(*) OVER (PARTITION BY transaction_id) > 1
