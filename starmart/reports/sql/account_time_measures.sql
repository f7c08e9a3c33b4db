WITH monthly AS (
    SELECT account_id, year, month, year * 12 + month AS position, sum(signed_amount) AS net
    FROM dated
    WHERE account_key IS NOT NULL
    GROUP BY ALL
), figures AS (
    SELECT m.account_id, m.year, m.month, m.net AS net_revenue,
           sum(e.net) FILTER (e.year = m.year AND e.month <= m.month) AS net_revenue_ytd,
           sum(e.net) FILTER (e.position = m.position - 12) AS net_revenue_ly,
           sum(e.net) FILTER (e.position = m.position - 1) AS previous
    FROM monthly m JOIN monthly e USING (account_id)
    GROUP BY ALL
)
SELECT * EXCLUDE previous, (coalesce(net_revenue, 0) - previous)::DOUBLE / nullif(previous, 0)::DOUBLE AS net_revenue_mom_pct
FROM figures
