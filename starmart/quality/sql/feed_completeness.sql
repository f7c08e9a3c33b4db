WITH days AS (
    SELECT date, count(transaction_id) AS n
    FROM calendar LEFT JOIN dated USING (date)
    WHERE date BETWEEN (SELECT min(date) FROM dated) AND (SELECT max(date) FROM dated)
    GROUP BY date
)
SELECT d.date, dayname(d.date) AS day_of_week, d.n AS txn_count, median(e.n) AS usual_count,
       CASE WHEN usual_count IS NULL THEN 'no_history'
            WHEN abs(d.n - usual_count) <= greatest(usual_count / 2, 3 * sqrt(usual_count + 1)) THEN 'normal'
            WHEN d.n = 0 THEN 'missing' WHEN d.n < usual_count THEN 'low' ELSE 'high' END AS status
FROM days d LEFT JOIN days e ON e.date BETWEEN d.date - 56 AND d.date - 7 AND (d.date - e.date) % 7 = 0
GROUP BY d.date, d.n
