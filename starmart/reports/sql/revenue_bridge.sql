WITH totals AS (
    SELECT account_id, year, quarter, coalesce(sum(signed_amount), 0) AS net
    FROM dated
    WHERE account_key IS NOT NULL
    GROUP BY ALL
), a_year_before AS (
    SELECT account_id, year + 1 AS year, quarter, coalesce(sum(signed_amount), 0) AS earlier
    FROM dated
    WHERE account_key IS NOT NULL AND date + INTERVAL 1 YEAR <= (SELECT max(date) FROM dated)
    GROUP BY ALL
), paired AS (
    SELECT * FROM totals FULL JOIN a_year_before USING (account_id, year, quarter)
)
SELECT year, quarter, segment, count(net) AS active_accounts,
       coalesce(sum(earlier), 0) AS net_revenue_ly,
       coalesce(sum(net) FILTER (earlier IS NULL), 0) AS gained,
       coalesce(sum(net - earlier) FILTER (net > earlier), 0) AS grown,
       coalesce(sum(net - earlier) FILTER (net < earlier), 0) AS shrunk,
       coalesce(-sum(earlier) FILTER (net IS NULL), 0) AS lost,
       net_revenue_ly + gained + grown + shrunk + lost AS net_revenue,
       least(last_day(make_date(year, 3 * quarter, 1)), (SELECT max(date) FROM dated)) AS compared_through
FROM paired JOIN accounts USING (account_id) SEMI JOIN totals USING (year, quarter)
WHERE year > (SELECT year(min(date)) FROM calendar)
GROUP BY year, quarter, segment
