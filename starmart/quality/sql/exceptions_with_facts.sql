SELECT transaction_id, rule, severity, date_key, region, category, amount, signed_amount, is_refund FROM exceptions
