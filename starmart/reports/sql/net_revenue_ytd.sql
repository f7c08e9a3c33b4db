WITH daily AS (SELECT region, date, sum(signed_amount) AS net FROM dated GROUP BY ALL),
spine AS (SELECT * FROM (SELECT DISTINCT region FROM dated), calendar)
SELECT s.region, s.date, sum(net) FILTER (d.date = s.date) AS net_revenue, sum(net) AS net_revenue_ytd
FROM spine s
LEFT JOIN daily d ON d.region IS NOT DISTINCT FROM s.region AND year(d.date) = year(s.date) AND d.date <= s.date
GROUP BY ALL
