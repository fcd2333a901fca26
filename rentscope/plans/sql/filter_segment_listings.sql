-- Current rows of the most frequent segment.
SELECT c.id, c.dataset, c.snapshot_date, c.price, c.neighbourhood_group_cleansed, c.property_type, c.cancellation_policy, c.bed_type
FROM {{current_listings}} AS c
JOIN (SELECT neighbourhood_group_cleansed, property_type, cancellation_policy, bed_type FROM {{current_listings}} AS c WHERE neighbourhood_group_cleansed IS NOT NULL AND property_type IS NOT NULL AND cancellation_policy IS NOT NULL AND bed_type IS NOT NULL GROUP BY neighbourhood_group_cleansed, property_type, cancellation_policy, bed_type ORDER BY count(*) DESC, neighbourhood_group_cleansed, property_type, cancellation_policy, bed_type LIMIT 1) AS t USING (neighbourhood_group_cleansed, property_type, cancellation_policy, bed_type)
