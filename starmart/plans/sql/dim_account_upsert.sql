WITH newest AS (
    SELECT account_id, region, segment, day AS opened_on
    FROM account_updates LEFT JOIN valid_days ON text = account_updates.opened_on
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY changed_at DESC, update_id DESC) = 1
), merged AS (
    SELECT * FROM newest
    UNION ALL
    SELECT account_id, region, segment, opened_on FROM account_members ANTI JOIN newest USING (account_id)
)
SELECT row_number() OVER (ORDER BY a.account_key IS NULL, m.account_id) AS account_key, m.*,
       CASE WHEN a.account_key IS NULL THEN 'inserted'
            WHEN a.region IS DISTINCT FROM m.region OR a.segment IS DISTINCT FROM m.segment
              OR a.opened_on IS DISTINCT FROM m.opened_on THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM merged m LEFT JOIN account_members a ON a.account_id = m.account_id
