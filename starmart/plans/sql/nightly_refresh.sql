SELECT (SELECT count(*) FROM calendar) AS dim_date_rows,
       (SELECT count(*) FROM accounts) AS dim_account_rows,
       (SELECT count(*) FROM merchants) AS dim_merchant_rows,
       total_fact_rows,
       (SELECT count(*) FROM txn_feed) AS staging_rows,
       (SELECT count(*) FROM exceptions WHERE rule = 'orphan_merchant') AS orphan_merchant,
       (SELECT count(*) FROM exceptions WHERE rule = 'orphan_account') AS orphan_account,
       (SELECT count(*) FROM exceptions WHERE rule = 'missing_or_out_of_range_date') AS missing_or_out_of_range_date,
       (SELECT count(*) FROM exceptions WHERE rule = 'negative_non_refund') AS negative_non_refund,
       total_exceptions, exception_rate, passed
FROM summary
