WITH late AS (
    SELECT account_id, (SELECT count(*) FROM accounts) + row_number() OVER (ORDER BY account_id) AS account_key
    FROM (SELECT account_id FROM account_updates EXCEPT SELECT account_id FROM accounts)
)
SELECT transaction_id, account_id, account_key, amount FROM txn_feed JOIN late USING (account_id)
