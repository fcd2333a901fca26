-- Labels current rows use that the dictionary lacks, and dictionary labels nobody uses.
WITH used AS (
  SELECT column_name, label, count(*) AS n_rows FROM (
    SELECT 'neighbourhood_group_cleansed' AS column_name, neighbourhood_group_cleansed AS label FROM {{current_listings}} AS c
    UNION ALL SELECT 'property_type', property_type FROM {{current_listings}} AS c
    UNION ALL SELECT 'cancellation_policy', cancellation_policy FROM {{current_listings}} AS c
    UNION ALL SELECT 'bed_type', bed_type FROM {{current_listings}} AS c) AS u
  WHERE label IS NOT NULL GROUP BY column_name, label),
known AS (SELECT DISTINCT column_name, label FROM label_codes
          WHERE column_name IN ('neighbourhood_group_cleansed', 'property_type', 'cancellation_policy', 'bed_type'))
SELECT u.column_name, u.label, 'uncoded' AS gap, u.n_rows FROM used u
WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.column_name = u.column_name AND k.label = u.label)
UNION ALL
SELECT k.column_name, k.label, 'unused' AS gap, 0 AS n_rows FROM known k
WHERE NOT EXISTS (SELECT 1 FROM used u WHERE u.column_name = k.column_name AND u.label = k.label)
