WITH totals AS (
    SELECT account_id, count(transaction_id) AS txn_count, coalesce(sum(signed_amount), 0) AS net_revenue
    FROM accounts LEFT JOIN feed USING (account_id)
    GROUP BY ALL
)
SELECT *, row_number() OVER ranking AS place, sum(net_revenue) OVER ranking AS cumulative_net,
       cumulative_net::DOUBLE / nullif(sum(net_revenue) OVER (), 0)::DOUBLE AS cumulative_share
FROM totals
WINDOW ranking AS (ORDER BY net_revenue DESC, account_id)
