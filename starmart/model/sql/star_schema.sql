-- The star schema in plain SQL. Every query definition builds on these names.
WITH date_texts AS (
    SELECT txn_date AS text FROM txn_feed
    UNION SELECT txn_date FROM txn_corrections
    UNION SELECT opened_on FROM accounts
    UNION SELECT opened_on FROM account_updates
), valid_days AS (
    SELECT text, TRY_CAST(text AS DATE) AS day
    FROM date_texts
    WHERE regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND text >= '0001' AND day IS NOT NULL
), year_counts AS (
    SELECT year(day)::INTEGER AS year, count(*) AS txn_count, 100 * count(*) >= sum(count(*)) OVER () AS qualifies
    FROM txn_feed JOIN valid_days ON text = txn_date
    GROUP BY 1
), calendar AS (
    SELECT unnest(generate_series(make_date(min(year), 1, 1), make_date(max(year), 12, 31), INTERVAL 1 DAY))::DATE AS date
    FROM year_counts
    WHERE qualifies
), early_years AS (
    SELECT year(day) AS year
    FROM txn_feed JOIN valid_days ON text = txn_date
    WHERE received_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
    GROUP BY 1
    QUALIFY 100 * count(*) >= sum(count(*)) OVER ()
), early_calendar AS (
    SELECT unnest(generate_series(make_date(min(year), 1, 1), make_date(max(year), 12, 31), INTERVAL 1 DAY))::DATE AS date
    FROM early_years
), account_members AS (
    SELECT row_number() OVER (ORDER BY account_id) AS account_key, account_id, region, segment, day AS opened_on
    FROM accounts LEFT JOIN valid_days ON text = accounts.opened_on
), merchant_members AS (
    SELECT row_number() OVER (ORDER BY merchant_id) AS merchant_key, merchant_id, merchant_name, category
    FROM merchants
), winning_corrections AS (
    SELECT * FROM txn_corrections
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC, correction_id DESC) = 1
), source_rows AS (
    SELECT false AS corrected, transaction_id, account_id, merchant_id, txn_date, amount, is_refund, received_at
    FROM txn_feed
    UNION ALL
    SELECT true, transaction_id, account_id, merchant_id, txn_date, amount, is_refund, received_at
    FROM winning_corrections
    WHERE is_void IS NOT TRUE
), described_rows AS (
    SELECT s.*, account_key, region, segment, opened_on, merchant_key, merchant_name, category,
           v.day AS txn_day,
           strftime(v.day, '%Y%m%d')::INTEGER AS date_key,
           c.date,
           year(c.date)::INTEGER AS year,
           quarter(c.date)::INTEGER AS quarter,
           month(c.date)::INTEGER AS month,
           CASE WHEN is_refund THEN -abs(amount) ELSE amount END AS signed_amount,
           CASE WHEN is_refund THEN amount ELSE 0 END AS refunded_amount,
           (amount > 0 AND is_refund IS NOT TRUE) IS TRUE AS is_purchase,
           list_distinct([
               CASE WHEN merchant_key IS NULL THEN 'orphan_merchant' END,
               CASE WHEN account_key IS NULL THEN 'orphan_account' END,
               CASE WHEN c.date IS NULL THEN 'missing_or_out_of_range_date' END,
               CASE WHEN amount < 0 AND is_refund IS NOT TRUE THEN 'negative_non_refund' END
           ]) AS broken_rules
    FROM source_rows s
    LEFT JOIN valid_days v ON v.text = s.txn_date
    LEFT JOIN calendar c ON c.date = v.day
    LEFT JOIN account_members USING (account_id)
    LEFT JOIN merchant_members USING (merchant_id)
), feed AS (
    SELECT * FROM described_rows WHERE NOT corrected
), early_feed AS (
    -- The rows received before 2025, judged against their own calendar.
    SELECT feed.* EXCLUDE (date, year, quarter, month, broken_rules), c.date,
           list_filter(broken_rules, lambda rule: rule <> 'missing_or_out_of_range_date')
               || if(c.date IS NULL, ['missing_or_out_of_range_date'], []) AS broken_rules
    FROM feed LEFT JOIN early_calendar c ON c.date = txn_day
    WHERE received_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
), corrected_feed AS (
    SELECT * FROM described_rows WHERE corrected OR transaction_id NOT IN (SELECT transaction_id FROM txn_corrections)
), dated AS (
    SELECT * FROM feed WHERE date IS NOT NULL
), resolved AS (
    SELECT * FROM dated WHERE account_key IS NOT NULL AND merchant_key IS NOT NULL
), rules (rule, severity) AS (
    VALUES ('orphan_merchant', 'error'), ('orphan_account', 'error'),
           ('missing_or_out_of_range_date', 'error'), ('negative_non_refund', 'warning')
), exceptions AS (
    SELECT * FROM feed JOIN rules ON list_contains(broken_rules, rule)
), summary AS (
    SELECT count(*) AS total_fact_rows,
           coalesce(sum(len(broken_rules)), 0)::BIGINT AS total_exceptions,
           (20000 * total_exceptions + total_fact_rows) // greatest(2 * total_fact_rows, 1) / 10000 AS exception_rate,
           total_exceptions = 0 AS passed
    FROM feed
)
