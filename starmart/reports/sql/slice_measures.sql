SELECT year, quarter, region, segment, category, count(*) AS total_transactions, sum(signed_amount) AS net_revenue,
       sum(amount) AS gross_amount, gross_amount::DOUBLE / total_transactions AS average_ticket,
       count(*) FILTER (is_refund) AS refund_count, refund_count / total_transactions AS refund_rate
FROM feed
GROUP BY year, quarter, region, segment, category
