WITH matches AS (
    SELECT filter_id, signed_amount, feed.is_refund AS refund,
           f.is_refund IS NULL OR f.is_refund = (feed.is_refund IS TRUE) AS flag_agrees
    FROM feed JOIN report_filters f
      ON (coalesce(len(regions), 0) = 0 OR list_position(regions, region) IS NOT NULL)
     AND (coalesce(len(segments), 0) = 0 OR list_position(segments, segment) IS NOT NULL)
     AND (coalesce(len(categories), 0) = 0 OR list_position(categories, category) IS NOT NULL)
     AND (date_from IS NULL OR date >= date_from) AND (date_to IS NULL OR date <= date_to)
)
SELECT filter_id, count(*) FILTER (flag_agrees) AS total_transactions,
       sum(signed_amount) FILTER (flag_agrees) AS net_revenue, count(*) FILTER (refund) AS refund_count,
       refund_count / nullif(total_transactions, 0) AS refund_rate
FROM report_filters LEFT JOIN matches USING (filter_id)
GROUP BY filter_id
