WITH targets (target, max_rate) AS (VALUES ('strict', 0.02::DOUBLE), ('normal', 0.05::DOUBLE)),
candidate AS (
    SELECT total_fact_rows AS fact_rows, total_exceptions AS exception_count,
           total_exceptions / greatest(total_fact_rows, 1) AS exception_rate
    FROM summary
)
SELECT *, exception_rate <= max_rate AS published, CASE WHEN published THEN fact_rows ELSE 0 END AS visible_fact_rows
FROM targets, candidate
