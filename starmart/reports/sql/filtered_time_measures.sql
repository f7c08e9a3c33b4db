WITH periods AS (
    SELECT filter_id, min(date) AS first, max(date) AS last, first < last AND last = last_day(last) AS ends_month
    FROM report_filters JOIN calendar ON (date_from IS NULL OR date >= date_from) AND (date_to IS NULL OR date <= date_to)
    GROUP BY filter_id
), sums AS (
    SELECT filter_id,
           sum(signed_amount) FILTER (date BETWEEN first AND last) AS net_revenue,
           sum(signed_amount) FILTER (year = year(last) AND date <= last) AS net_revenue_ytd,
           sum(signed_amount) FILTER (date BETWEEN first - INTERVAL 1 YEAR
               AND if(ends_month, last_day(last - INTERVAL 1 YEAR), last - INTERVAL 1 YEAR)) AS net_revenue_ly,
           sum(signed_amount) FILTER (date BETWEEN first - INTERVAL 1 MONTH
               AND if(ends_month, last_day(last - INTERVAL 1 MONTH), last - INTERVAL 1 MONTH)) AS previous
    FROM periods JOIN report_filters f USING (filter_id) JOIN dated
      ON (coalesce(len(regions), 0) = 0 OR list_position(regions, region) IS NOT NULL)
     AND (coalesce(len(segments), 0) = 0 OR list_position(segments, segment) IS NOT NULL)
     AND (coalesce(len(categories), 0) = 0 OR list_position(categories, category) IS NOT NULL)
     AND (f.is_refund IS NULL OR f.is_refund = (dated.is_refund IS TRUE))
    GROUP BY filter_id
)
SELECT filter_id, net_revenue, net_revenue_ytd, net_revenue_ly,
       (coalesce(net_revenue, 0) - previous)::DOUBLE / nullif(previous, 0)::DOUBLE AS net_revenue_mom_pct
FROM report_filters LEFT JOIN sums USING (filter_id)
