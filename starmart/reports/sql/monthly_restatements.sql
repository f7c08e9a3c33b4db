WITH closing AS (
    SELECT *, (SELECT min(run_at) FROM refresh_runs WHERE epoch_us(run_at) >= epoch_us(last_day(date) + 1)) AS closed_at
    FROM dated
)
SELECT year, month, closed_at, count(*) AS txn_count, count(*) FILTER (received_at > closed_at) AS late_count,
       coalesce(sum(signed_amount) FILTER ((received_at > closed_at) IS NOT TRUE), 0) AS net_at_close,
       coalesce(sum(signed_amount) FILTER (received_at > closed_at), 0) AS late_net,
       net_at_close + late_net AS net_revenue
FROM closing
GROUP BY year, month, closed_at
