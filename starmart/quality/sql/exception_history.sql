WITH seen AS (
    SELECT run_id, year(txn_day) AS year, broken_rules, count(*) AS n
    FROM refresh_runs JOIN feed ON received_at <= run_at
    GROUP BY ALL
), run_years AS (
    SELECT run_id, year FROM seen WHERE year IS NOT NULL GROUP BY run_id, year
    QUALIFY 100 * sum(n) >= sum(sum(n)) OVER (PARTITION BY run_id)
), run_calendars AS (
    SELECT run_id, min(year) AS first_year, max(year) AS last_year FROM run_years GROUP BY run_id
)
SELECT run_id, run_at AS detected_at, rule, severity, coalesce(sum(n), 0)::BIGINT AS fact_rows,
       coalesce(sum(n) FILTER (
           CASE WHEN rule = 'missing_or_out_of_range_date' THEN (year BETWEEN first_year AND last_year) IS NOT TRUE
                ELSE list_contains(broken_rules, rule) END), 0)::BIGINT AS exception_count
FROM refresh_runs LEFT JOIN seen USING (run_id) LEFT JOIN run_calendars USING (run_id), rules
GROUP BY ALL
