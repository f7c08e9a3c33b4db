SELECT DISTINCT transaction_id, account_id, merchant_id, txn_date, amount, is_refund FROM txn_feed
