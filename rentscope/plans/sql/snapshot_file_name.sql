-- Staged file name of every landing file.
SELECT source_file, dataset, snapshot_date,
  strftime(snapshot_date, '%Y-%m-%d') || '.csv' AS file_name,
  dataset || '/' || strftime(snapshot_date, '%Y-%m-%d') || '.csv' AS staged_key
FROM (SELECT DISTINCT source_file,
        NULLIF(regexp_extract(source_file, 'landing/([^/]+)/([^/]+)/', 1), '') AS dataset,
        CAST(try_strptime(regexp_extract(source_file, 'landing/([^/]+)/([^/]+)/', 2), '%Y-%m-%d') AS DATE) AS snapshot_date
      FROM listings_raw) AS f
