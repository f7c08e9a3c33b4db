WITH matched AS (
    SELECT line_id, '^' || repeat('("[^"]*"|[^",]*),', 5) || '("[^"]*"|[^",]*)$' AS pattern,
           regexp_matches(raw_line, pattern) AS shaped,
           unnest(regexp_extract(raw_line, pattern, ['id', 'account', 'merchant', 'day', 'money', 'flag']))
    FROM txn_csv_lines
    WHERE raw_line <> '' AND NOT starts_with(raw_line, 'transaction_id,')
), fields AS (
    SELECT line_id, shaped, nullif(replace(COLUMNS(* EXCLUDE (line_id, pattern, shaped)), '"', ''), '') FROM matched
), judged AS (
    SELECT *, CASE WHEN NOT shaped THEN 'bad_shape'
                   WHEN id IS NULL OR NOT regexp_full_match(merchant, '-?\d{1,18}')
                     OR NOT regexp_full_match(money, '-?\d{1,16}(\.\d\d?)?')
                     OR lower(flag) NOT IN ('true', 'false', '1', '0') THEN 'bad_value'
                   ELSE 'ok' END AS status
    FROM fields
)
SELECT line_id, status, id AS transaction_id, account AS account_id, merchant::BIGINT AS merchant_id, day AS txn_date,
       money::DECIMAL(18, 2) AS amount, lower(flag) IN ('true', '1') AS is_refund
FROM judged
WHERE status = 'ok'
UNION ALL BY NAME
SELECT line_id, status FROM judged WHERE status <> 'ok'
