WITH orphans AS (
    SELECT account_id, count(*) AS txn_count, sum(signed_amount) AS net_revenue
    FROM feed
    WHERE account_id IS NOT NULL AND account_key IS NULL
    GROUP BY ALL
)
SELECT o.account_id,
       CASE count(a.account_id) WHEN 0 THEN 'unknown' WHEN 1 THEN 'matched' ELSE 'ambiguous' END AS status,
       CASE WHEN status = 'matched' THEN min(a.account_id) END AS repaired_account_id, txn_count, net_revenue
FROM orphans o LEFT JOIN accounts a ON upper(trim(a.account_id, ' ')) = upper(trim(o.account_id, ' '))
GROUP BY o.account_id, txn_count, net_revenue
