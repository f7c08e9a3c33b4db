SELECT transaction_id, date_key, account_key, merchant_key, amount, signed_amount, is_refund, received_at FROM feed
