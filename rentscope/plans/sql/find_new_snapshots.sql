-- Landed snapshots that the manifest does not list in any zone.
SELECT dataset, snapshot_date, count(*) AS n_lines, min(landed_at) AS first_landed
FROM {{landed_pairs}} AS l
WHERE dataset IS NOT NULL AND snapshot_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM snapshot_manifest m
                  WHERE m.dataset = l.dataset AND m.snapshot_date = l.snapshot_date)
GROUP BY dataset, snapshot_date
