WITH used AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_id FROM feed
    WHERE account_key IS NOT NULL AND merchant_key IS NOT NULL AND txn_day IS NOT NULL AND amount IS NOT NULL
)
SELECT r.transaction_id, r.txn_day AS refund_date, abs(r.amount) AS refund_amount,
       p.transaction_id AS purchase_id, (r.txn_day - p.txn_day)::INTEGER AS days_to_refund
FROM used r
LEFT JOIN used p ON p.is_purchase AND p.account_id = r.account_id AND p.merchant_id = r.merchant_id
                AND p.amount = abs(r.amount) AND p.txn_day <= r.txn_day
WHERE r.is_refund
QUALIFY row_number() OVER (PARTITION BY r.row_id ORDER BY p.txn_day DESC, p.transaction_id) = 1
