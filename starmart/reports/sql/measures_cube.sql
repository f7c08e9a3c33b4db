SELECT grouping(year) = 1 AS all_years, grouping(region) = 1 AS all_regions, grouping(category) = 1 AS all_categories,
       year, region, category,
       count(*) AS txn_count, count(DISTINCT account_key) AS active_accounts, sum(signed_amount) AS net_revenue
FROM feed
GROUP BY CUBE (year, region, category)
HAVING txn_count > 0
