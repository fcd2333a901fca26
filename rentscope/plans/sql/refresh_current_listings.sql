-- Curated rows of the snapshot each dataset ends with in staging, if it has landed lines.
WITH pairs AS (
  SELECT dataset, snapshot_date FROM snapshot_manifest
  UNION
  SELECT dataset, snapshot_date FROM {{landed_pairs}} AS l
  WHERE dataset IS NOT NULL AND snapshot_date IS NOT NULL),
staged AS (SELECT dataset, max(snapshot_date) AS snapshot_date FROM pairs GROUP BY dataset)
SELECT c.* FROM {{curated_listings}} AS c
JOIN staged s ON c.dataset = s.dataset AND c.snapshot_date = s.snapshot_date
