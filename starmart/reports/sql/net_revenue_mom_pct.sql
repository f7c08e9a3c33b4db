WITH daily AS (SELECT segment, date, sum(signed_amount) AS net FROM dated GROUP BY ALL),
spine AS (SELECT * FROM (SELECT DISTINCT segment FROM dated), calendar)
SELECT s.segment, s.date, d.net AS net_revenue, p.net AS previous_net_revenue,
       (coalesce(d.net, 0) - p.net)::DOUBLE / nullif(p.net, 0)::DOUBLE AS net_revenue_mom_pct
FROM spine s
LEFT JOIN daily d ON d.segment IS NOT DISTINCT FROM s.segment AND d.date = s.date
LEFT JOIN daily p ON p.segment IS NOT DISTINCT FROM s.segment AND p.date = s.date - INTERVAL 1 MONTH
