-- Sorted distinct labels of each categorical feature numbered from zero.
WITH labels AS (
  SELECT DISTINCT 'neighbourhood_group_cleansed' AS column_name, neighbourhood_group_cleansed AS label FROM {{current_listings}} AS c
  UNION SELECT 'property_type', property_type FROM {{current_listings}} AS c
  UNION SELECT 'room_type', room_type FROM {{current_listings}} AS c
  UNION SELECT 'bed_type', bed_type FROM {{current_listings}} AS c
  UNION SELECT 'cancellation_policy', cancellation_policy FROM {{current_listings}} AS c)
SELECT column_name, label,
  CAST(row_number() OVER (PARTITION BY column_name ORDER BY label) - 1 AS INTEGER) AS code
FROM labels WHERE label IS NOT NULL
