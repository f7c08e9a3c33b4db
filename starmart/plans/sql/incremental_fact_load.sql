WITH times AS (SELECT run_at, min(run_id) AS run_id FROM refresh_runs GROUP BY ALL),
loaded AS (SELECT feed.*, run_id FROM feed ASOF JOIN times ON received_at <= run_at)
SELECT run_id, count(transaction_id) AS rows_loaded,
       count(transaction_id) FILTER (account_key IS NULL OR merchant_key IS NULL) AS orphan_rows,
       count(*) FILTER (epoch_us(txn_day + 2) <= epoch_us(run_at)) AS late_rows, sum(signed_amount) AS net_revenue
FROM refresh_runs LEFT JOIN loaded USING (run_id)
GROUP BY ALL
