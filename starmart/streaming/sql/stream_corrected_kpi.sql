SELECT year, month, count(*) AS txn_count, count(*) FILTER (is_refund) AS refund_count, sum(signed_amount) AS net_revenue
FROM corrected_feed
WHERE date IS NOT NULL
GROUP BY ALL
