WITH labels AS (
    SELECT 'region' AS attribute, region AS raw_label FROM accounts
    UNION ALL SELECT 'segment', segment FROM accounts
    UNION ALL SELECT 'category', category FROM merchants
), spellings AS (
    SELECT attribute, raw_label, count(*) AS member_count,
           nfc_normalize(lower(regexp_replace(trim(raw_label, ' '), ' +', ' ', 'g'))) AS plain
    FROM labels
    WHERE raw_label IS NOT NULL
    GROUP BY attribute, raw_label
)
SELECT attribute, raw_label, CASE WHEN plain <> '' THEN first(raw_label) OVER alike END AS conformed_label, member_count
FROM spellings
WINDOW alike AS (PARTITION BY attribute, plain ORDER BY member_count DESC, raw_label)
