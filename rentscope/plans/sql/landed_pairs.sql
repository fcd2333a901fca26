-- Landed lines with their dataset and snapshot date parsed from the landing path.
SELECT id, landed_at,
  NULLIF(regexp_extract(source_file, 'landing/([^/]+)/([^/]+)/', 1), '') AS dataset,
  CASE WHEN regexp_full_match(regexp_extract(source_file, 'landing/([^/]+)/([^/]+)/', 2), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN CAST(try_strptime(regexp_extract(source_file, 'landing/([^/]+)/([^/]+)/', 2), '%Y-%m-%d') AS DATE) END AS snapshot_date
FROM listings_raw
