SELECT transaction_id, date, year, quarter, month, isodow(date) >= 6 AS is_weekend, account_id, region, segment,
       merchant_id, merchant_name, category, amount, signed_amount, is_refund
FROM resolved
