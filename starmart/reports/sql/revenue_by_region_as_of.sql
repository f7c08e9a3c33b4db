WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM dated),
placed AS (
    SELECT year, month, signed_amount, CASE WHEN update_id IS NULL THEN n.region ELSE u.region END AS region
    FROM numbered n
    LEFT JOIN account_updates u ON u.account_id = n.account_id AND epoch_us(changed_at) < epoch_us(date + 1)
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT year, month, region, count(*) AS txn_count, sum(signed_amount) AS net_revenue FROM placed GROUP BY ALL
