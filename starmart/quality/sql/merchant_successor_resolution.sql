WITH RECURSIVE orphans AS (
    SELECT merchant_id, count(*) AS txn_count, sum(signed_amount) AS net_revenue
    FROM feed
    WHERE merchant_id IS NOT NULL AND merchant_key IS NULL
    GROUP BY ALL
), walk AS (
    SELECT merchant_id, merchant_id AS reached, []::BIGINT[] AS passed FROM orphans
    UNION ALL
    SELECT w.merchant_id, s.successor_id, list_append(w.passed, w.reached)
    FROM walk w JOIN merchant_successors s ON s.merchant_id = w.reached
    WHERE w.reached NOT IN (SELECT merchant_id FROM merchants) AND NOT list_contains(w.passed, w.reached)
), ends AS (
    SELECT *, CASE WHEN reached IN (SELECT merchant_id FROM merchants) THEN 'resolved'
                   WHEN list_contains(passed, reached) THEN 'loop' ELSE 'dead_end' END AS status
    FROM walk
    QUALIFY len(passed) = max(len(passed)) OVER (PARTITION BY merchant_id)
)
SELECT merchant_id, status, CASE WHEN status = 'resolved' THEN reached END AS resolved_merchant_id,
       CASE WHEN status = 'resolved' THEN len(passed)::INTEGER END AS hops, txn_count, net_revenue
FROM orphans JOIN ends USING (merchant_id)
