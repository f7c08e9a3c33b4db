WITH states AS (
    SELECT account_id, region, segment, changed_at AS valid_from FROM account_updates
    QUALIFY row_number() OVER (PARTITION BY account_id, changed_at ORDER BY update_id DESC) = 1
    UNION ALL
    SELECT account_id, region, segment, NULL FROM accounts
), changes AS (
    SELECT * FROM states
    WINDOW history AS (PARTITION BY account_id ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER history = 1
         OR region IS DISTINCT FROM lag(region) OVER history OR segment IS DISTINCT FROM lag(segment) OVER history
)
SELECT account_id, (row_number() OVER versions)::INTEGER AS version_no, region, segment, valid_from,
       lead(valid_from) OVER versions AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW versions AS (PARTITION BY account_id ORDER BY valid_from NULLS FIRST)
