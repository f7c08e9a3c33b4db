WITH months AS (
    SELECT date AS start, year(date)::INTEGER AS year, month(date)::INTEGER AS month FROM calendar WHERE day(date) = 1
), figures AS (
    SELECT m.year, m.month,
           sum(signed_amount) FILTER (datediff('month', date, start) = 0) AS net_revenue,
           sum(signed_amount) FILTER (d.year = m.year AND d.month <= m.month) AS net_revenue_ytd,
           sum(signed_amount) FILTER (datediff('month', date, start) = 12) AS net_revenue_ly,
           sum(signed_amount) FILTER (datediff('month', date, start) = 1) AS previous,
           (sum(amount) FILTER (datediff('month', date, start) = 0))::DOUBLE
               / count(*) FILTER (datediff('month', date, start) = 0) AS average_ticket
    FROM months m LEFT JOIN dated d ON d.year BETWEEN m.year - 1 AND m.year
    GROUP BY ALL
)
SELECT year, month, net_revenue, net_revenue_ytd, net_revenue_ly,
       (coalesce(net_revenue, 0) - previous)::DOUBLE / nullif(previous, 0)::DOUBLE AS net_revenue_mom_pct, average_ticket
FROM figures
