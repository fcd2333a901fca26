-- Segment averages per dataset and snapshot date.
SELECT dataset, snapshot_date, neighbourhood_group_cleansed, property_type, cancellation_policy, bed_type, avg(CAST(price AS DOUBLE)) AS avg_price, count(*) AS n_comparables
FROM {{curated_listings}} AS c
WHERE neighbourhood_group_cleansed IS NOT NULL AND property_type IS NOT NULL AND cancellation_policy IS NOT NULL AND bed_type IS NOT NULL
GROUP BY dataset, snapshot_date, neighbourhood_group_cleansed, property_type, cancellation_policy, bed_type
