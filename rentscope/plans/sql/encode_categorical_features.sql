-- Category codes of the five categorical features; NULL gets one past the last code.
WITH cur AS (SELECT * FROM {{current_listings}} AS c0),
labels AS (
  SELECT DISTINCT 'neighbourhood_group_cleansed' AS column_name, neighbourhood_group_cleansed AS label FROM cur
  UNION SELECT 'property_type', property_type FROM cur
  UNION SELECT 'room_type', room_type FROM cur
  UNION SELECT 'bed_type', bed_type FROM cur
  UNION SELECT 'cancellation_policy', cancellation_policy FROM cur),
dict AS (SELECT column_name, label,
           CAST(row_number() OVER (PARTITION BY column_name ORDER BY label) - 1 AS INTEGER) AS code
         FROM labels WHERE label IS NOT NULL),
n AS (SELECT column_name, CAST(count(*) AS INTEGER) AS n FROM dict GROUP BY column_name)
SELECT c.id, c.dataset,
  coalesce(d1.code, (SELECT n FROM n WHERE column_name = 'neighbourhood_group_cleansed'), 0) AS neighbourhood_group_cleansed,
  coalesce(d2.code, (SELECT n FROM n WHERE column_name = 'property_type'), 0) AS property_type,
  coalesce(d3.code, (SELECT n FROM n WHERE column_name = 'room_type'), 0) AS room_type,
  coalesce(d4.code, (SELECT n FROM n WHERE column_name = 'bed_type'), 0) AS bed_type,
  coalesce(d5.code, (SELECT n FROM n WHERE column_name = 'cancellation_policy'), 0) AS cancellation_policy
FROM cur c
LEFT JOIN dict d1 ON d1.column_name = 'neighbourhood_group_cleansed' AND d1.label = c.neighbourhood_group_cleansed
LEFT JOIN dict d2 ON d2.column_name = 'property_type' AND d2.label = c.property_type
LEFT JOIN dict d3 ON d3.column_name = 'room_type' AND d3.label = c.room_type
LEFT JOIN dict d4 ON d4.column_name = 'bed_type' AND d4.label = c.bed_type
LEFT JOIN dict d5 ON d5.column_name = 'cancellation_policy' AND d5.label = c.cancellation_policy
