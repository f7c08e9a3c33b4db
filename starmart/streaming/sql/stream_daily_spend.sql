SELECT date, region, category, count(*) AS txn_count, sum(signed_amount) AS net_amount, sum(refunded_amount) AS refund_amount
FROM resolved
GROUP BY ALL
