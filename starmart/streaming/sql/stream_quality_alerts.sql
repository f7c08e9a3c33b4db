WITH counted AS (
    SELECT len(broken_rules) AS exceptions,
           to_timestamp((floor(epoch(received_at) / 21600) - unnest([0, 1, 2, 3])) * 21600) AS window_start
    FROM feed
)
SELECT window_start, count(*) AS txn_count, sum(exceptions)::BIGINT AS exception_count,
       exception_count / txn_count AS exception_rate, exception_rate > 0.05::DOUBLE AS alert
FROM counted
GROUP BY window_start
