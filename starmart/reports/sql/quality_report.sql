SELECT rule, severity, count(*) AS exception_count, sum(signed_amount) AS affected_net_revenue,
       (SELECT sum(signed_amount) FROM feed) AS total_net_revenue,
       (SELECT 1 - total_exceptions / total_fact_rows FROM summary) AS data_quality_score
FROM exceptions
GROUP BY rule, severity
