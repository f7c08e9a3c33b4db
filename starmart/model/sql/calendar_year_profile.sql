SELECT year, txn_count, txn_count / sum(txn_count) OVER () AS share, qualifies,
       year IN (SELECT year(date) FROM calendar) AS in_calendar
FROM year_counts
UNION ALL
SELECT NULL, count(*), NULL, false, false FROM feed WHERE txn_day IS NULL HAVING count(*) > 0
