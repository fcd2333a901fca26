-- Each dataset's newest landed snapshot with its landing time, lines and distinct listings.
SELECT l.dataset, l.snapshot_date, min(l.landed_at) AS landed_at, count(*) AS n_lines,
  count(DISTINCT l.id) AS n_listings
FROM {{landed_pairs}} AS l
JOIN (SELECT dataset, max(snapshot_date) AS snapshot_date FROM {{landed_pairs}} AS p
      WHERE dataset IS NOT NULL AND snapshot_date IS NOT NULL GROUP BY dataset) AS m
  ON l.dataset = m.dataset AND l.snapshot_date = m.snapshot_date
GROUP BY l.dataset, l.snapshot_date
