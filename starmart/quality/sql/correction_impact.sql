SELECT year, month,
       CASE WHEN is_void THEN 'voided'
            WHEN transaction_id IN (SELECT transaction_id FROM txn_feed) THEN 'replaced' ELSE 'added' END AS kind,
       count(*) FILTER (NOT corrected) AS rows_removed, count(*) FILTER (corrected) AS rows_added,
       coalesce(sum(CASE WHEN corrected THEN signed_amount ELSE -signed_amount END), 0) AS net_change
FROM described_rows JOIN winning_corrections USING (transaction_id)
GROUP BY 1, 2, 3
