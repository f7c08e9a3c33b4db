SELECT filter_id, region, category,
       count(*) AS txn_count, sum(signed_amount) AS net_amount, sum(refunded_amount) AS refund_amount
FROM resolved JOIN report_filters
  ON (coalesce(len(regions), 0) = 0 OR list_position(regions, region) IS NOT NULL)
 AND (coalesce(len(categories), 0) = 0 OR list_position(categories, category) IS NOT NULL)
 AND (date_from IS NULL OR date >= date_from) AND (date_to IS NULL OR date <= date_to)
GROUP BY ALL
