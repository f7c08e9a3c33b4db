SELECT count(*) AS total_transactions, sum(signed_amount) AS net_revenue, sum(amount) AS gross_amount,
       gross_amount::DOUBLE / total_transactions AS average_ticket, count(*) FILTER (is_refund) AS refund_count,
       refund_count / nullif(total_transactions, 0) AS refund_rate,
       coalesce(sum(len(broken_rules)), 0)::BIGINT AS exception_count,
       exception_count / nullif(total_transactions, 0) AS exception_rate,
       1 - coalesce(exception_rate, 0) AS data_quality_score
FROM feed
