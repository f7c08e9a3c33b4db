WITH sizes AS (
    SELECT date_trunc('month', opened_on)::DATE AS cohort_month, count(*) AS cohort_size FROM account_members GROUP BY ALL
)
SELECT cohort_month, datediff('month', opened_on, date)::INTEGER AS months_open, cohort_size,
       count(DISTINCT account_id) AS active_accounts, active_accounts / cohort_size AS active_share,
       sum(signed_amount) AS net_revenue
FROM dated JOIN sizes ON cohort_month = date_trunc('month', opened_on)
WHERE date >= opened_on
GROUP BY 1, 2, 3
