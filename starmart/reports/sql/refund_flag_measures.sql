SELECT year, category, feed.is_refund IS TRUE AS is_refund, count(*) AS total_transactions,
       sum(signed_amount) AS net_revenue, sum(amount) AS gross_amount,
       gross_amount::DOUBLE / total_transactions AS average_ticket,
       (sum(count(*) FILTER (feed.is_refund)) OVER (PARTITION BY year, category))::BIGINT AS refund_count,
       refund_count / total_transactions AS refund_rate
FROM feed
GROUP BY 1, 2, 3
