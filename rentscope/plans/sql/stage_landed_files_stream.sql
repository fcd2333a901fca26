-- Manifest after staging: per dataset the latest date is staged, every other date archived.
WITH pairs AS (
  SELECT dataset, snapshot_date FROM snapshot_manifest
  UNION
  SELECT dataset, snapshot_date FROM {{landed_pairs}} AS l
  WHERE dataset IS NOT NULL AND snapshot_date IS NOT NULL)
SELECT dataset, snapshot_date, strftime(snapshot_date, '%Y-%m-%d') || '.csv' AS file_name,
  CASE WHEN snapshot_date = max(snapshot_date) OVER (PARTITION BY dataset)
       THEN 'staging' ELSE 'archive' END AS zone
FROM pairs
