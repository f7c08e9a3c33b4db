WITH active AS (SELECT DISTINCT merchant_id, date FROM dated WHERE merchant_key IS NOT NULL)
SELECT merchant_id, date + 1 AS gap_start, lead(date) OVER (PARTITION BY merchant_id ORDER BY date) - 1 AS gap_end,
       (gap_end - gap_start + 1)::INTEGER AS gap_days
FROM active
QUALIFY gap_days >= 7
