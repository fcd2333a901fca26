-- Segment average price per snapshot beside the same segment's previous snapshot.
WITH h AS (
  SELECT dataset, snapshot_date, neighbourhood_group_cleansed, property_type, cancellation_policy,
    bed_type, avg(CAST(price AS DOUBLE)) AS avg_price, count(*) AS n_comparables
  FROM {{curated_listings}} AS c
  WHERE neighbourhood_group_cleansed IS NOT NULL AND property_type IS NOT NULL
    AND cancellation_policy IS NOT NULL AND bed_type IS NOT NULL
  GROUP BY ALL)
SELECT dataset, snapshot_date, neighbourhood_group_cleansed, property_type, cancellation_policy,
  bed_type, avg_price, n_comparables,
  lag(snapshot_date) OVER w AS previous_snapshot_date,
  lag(avg_price) OVER w AS previous_avg_price,
  CASE WHEN lag(avg_price) OVER w <> 0 THEN (avg_price / lag(avg_price) OVER w - 1) * 100 END AS change_pct
FROM h
WINDOW w AS (PARTITION BY dataset, neighbourhood_group_cleansed, property_type, cancellation_policy, bed_type
             ORDER BY snapshot_date)
