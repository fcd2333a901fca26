-- Curated rows of each dataset's latest snapshot date.
SELECT c.*
FROM {{curated_listings}} AS c
JOIN (SELECT dataset, max(snapshot_date) AS snapshot_date
      FROM {{curated_listings}} AS c0 GROUP BY dataset) AS m
  ON c.dataset = m.dataset AND c.snapshot_date = m.snapshot_date
