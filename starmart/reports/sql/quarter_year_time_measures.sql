WITH daily AS (SELECT region, date, sum(signed_amount) AS net FROM dated GROUP BY ALL),
periods AS (
    SELECT year(date)::INTEGER AS year, coalesce(quarter(date), 0)::INTEGER AS quarter,
           min(date) AS start, max(date) + 1 AS stop
    FROM calendar
    GROUP BY year(date), ROLLUP (quarter(date))
), spine AS (
    SELECT * FROM (SELECT DISTINCT region FROM dated), periods
), figures AS (
    SELECT s.region, year, quarter,
           sum(net) FILTER (date >= start AND date < stop) AS net_revenue,
           sum(net) FILTER (year(date) = year AND date < stop) AS net_revenue_ytd,
           sum(net) FILTER (date >= start - INTERVAL 1 YEAR AND date < stop - INTERVAL 1 YEAR) AS net_revenue_ly,
           sum(net) FILTER (date >= start - INTERVAL 1 MONTH AND date < stop - INTERVAL 1 MONTH) AS previous
    FROM spine s JOIN daily d ON d.region IS NOT DISTINCT FROM s.region
    GROUP BY ALL
)
SELECT * EXCLUDE previous, (coalesce(net_revenue, 0) - previous)::DOUBLE / nullif(previous, 0)::DOUBLE AS net_revenue_mom_pct
FROM figures
