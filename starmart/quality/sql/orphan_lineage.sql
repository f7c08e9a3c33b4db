WITH orphans AS (
    SELECT 'account' AS dimension, account_id AS source_id, signed_amount, received_at FROM feed WHERE account_key IS NULL
    UNION ALL
    SELECT 'merchant', merchant_id::VARCHAR, signed_amount, received_at FROM feed WHERE merchant_key IS NULL
)
SELECT dimension, source_id, count(*) AS txn_count, sum(signed_amount) AS net_revenue,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM orphans
GROUP BY ALL
