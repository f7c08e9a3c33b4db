WITH screened AS (
    SELECT transaction_id, received_at,
           CASE WHEN length(transaction_id) > 20 THEN 'too_long'
                WHEN amount IS NULL OR is_refund IS NULL THEN 'null_value'
                WHEN txn_day IS NOT NULL AND date IS NULL THEN 'unknown_date' END AS fault
    FROM feed
)
SELECT transaction_id, received_at,
       coalesce(fault, CASE WHEN row_number() OVER arrivals = 1 THEN 'loaded' ELSE 'repeated_key' END) AS status
FROM screened
WINDOW arrivals AS (PARTITION BY transaction_id, fault ORDER BY received_at)
