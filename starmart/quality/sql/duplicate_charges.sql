SELECT account_id, merchant_id, txn_day AS date, amount, count(DISTINCT transaction_id) AS charge_count,
       min(transaction_id) AS first_transaction_id, (amount * (charge_count - 1))::DECIMAL(28, 2) AS excess_amount
FROM feed
WHERE is_purchase AND account_key IS NOT NULL AND merchant_key IS NOT NULL AND txn_day IS NOT NULL
GROUP BY account_id, merchant_id, txn_day, amount
HAVING charge_count > 1
