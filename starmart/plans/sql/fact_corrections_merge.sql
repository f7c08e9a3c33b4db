SELECT transaction_id, date_key, account_key, merchant_key, amount, signed_amount, is_refund, corrected FROM corrected_feed
