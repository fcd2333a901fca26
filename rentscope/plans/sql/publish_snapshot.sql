-- Decision for each landed snapshot against the prior manifest.
WITH pairs AS (SELECT DISTINCT dataset, snapshot_date FROM {{landed_pairs}} AS l
               WHERE dataset IS NOT NULL AND snapshot_date IS NOT NULL),
staged AS (SELECT dataset, max(snapshot_date) AS staged_date FROM snapshot_manifest
           WHERE zone = 'staging' GROUP BY dataset),
archived AS (SELECT DISTINCT dataset, snapshot_date FROM snapshot_manifest WHERE zone = 'archive')
SELECT p.dataset, p.snapshot_date, s.staged_date,
  CASE WHEN s.staged_date IS NULL THEN 'initial'
       WHEN p.snapshot_date = s.staged_date OR a.dataset IS NOT NULL THEN 'unchanged'
       WHEN p.snapshot_date > s.staged_date THEN 'rotate'
       ELSE 'late' END AS action
FROM pairs p
LEFT JOIN staged s ON p.dataset = s.dataset
LEFT JOIN archived a ON p.dataset = a.dataset AND p.snapshot_date = a.snapshot_date
