SELECT date, region, category, count(*) AS txn_count, sum(signed_amount) AS net_amount, sum(refunded_amount) AS refund_amount
FROM corrected_feed
WHERE date IS NOT NULL AND account_key IS NOT NULL AND merchant_key IS NOT NULL
GROUP BY ALL
