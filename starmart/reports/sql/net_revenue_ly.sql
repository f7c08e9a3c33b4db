WITH daily AS (SELECT category, date, sum(signed_amount) AS net FROM dated GROUP BY ALL),
spine AS (SELECT * FROM (SELECT DISTINCT category FROM dated), calendar)
SELECT s.category, s.date, d.net AS net_revenue, p.net AS net_revenue_ly
FROM spine s
LEFT JOIN daily d ON d.category IS NOT DISTINCT FROM s.category AND d.date = s.date
LEFT JOIN daily p ON p.category IS NOT DISTINCT FROM s.category AND p.date = s.date - INTERVAL 1 YEAR
