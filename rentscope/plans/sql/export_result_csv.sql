-- Average current price and row count per segment without NULL keys.
SELECT neighbourhood_group_cleansed, property_type, cancellation_policy, bed_type, avg(CAST(price AS DOUBLE)) AS avg_price, count(*) AS n_comparables
FROM {{current_listings}} AS c
WHERE neighbourhood_group_cleansed IS NOT NULL AND property_type IS NOT NULL AND cancellation_policy IS NOT NULL AND bed_type IS NOT NULL
GROUP BY neighbourhood_group_cleansed, property_type, cancellation_policy, bed_type
