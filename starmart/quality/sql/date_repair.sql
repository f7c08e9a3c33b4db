WITH rewritten AS (
    SELECT transaction_id, txn_date, trim(txn_date, ' ') AS t,
           CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN t[1:10]
                WHEN regexp_full_match(t, '\d\d/\d\d/\d{4}') THEN t[7:10] || '-' || t[4:5] || '-' || t[1:2]
                WHEN regexp_full_match(t, '\d{4}/\d\d/\d\d') THEN replace(t, '/', '-')
                WHEN regexp_full_match(t, '\d{8}') THEN t[1:4] || '-' || t[5:6] || '-' || t[7:8] END AS iso
    FROM feed
    WHERE txn_day IS NULL
)
SELECT transaction_id, txn_date, CASE WHEN iso >= '0001' THEN TRY_CAST(iso AS DATE) END AS repaired_date,
       strftime(repaired_date, '%Y%m%d')::INTEGER AS date_key
FROM rewritten
