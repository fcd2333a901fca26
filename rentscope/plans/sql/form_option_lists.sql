-- Distinct values of the four drop-down columns; NULL kept.
SELECT 'neighbourhood_group_cleansed' AS column_name, neighbourhood_group_cleansed AS value FROM {{current_listings}} AS c
UNION
SELECT 'property_type' AS column_name, property_type AS value FROM {{current_listings}} AS c
UNION
SELECT 'cancellation_policy' AS column_name, cancellation_policy AS value FROM {{current_listings}} AS c
UNION
SELECT 'bed_type' AS column_name, bed_type AS value FROM {{current_listings}} AS c
