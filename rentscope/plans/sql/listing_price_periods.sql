-- Price history: runs of snapshots that show a listing at one price. Snapshots are numbered per
-- dataset, so a run keeps the difference between that number and the row number per price.
WITH c AS (
  SELECT dataset, id, snapshot_date, price,
    nullif(last_scraped, CAST(current_date AS TIMESTAMP)) AS scraped
  FROM {{curated_listings}} AS l),
lines AS (
  SELECT * FROM c
  QUALIFY row_number() OVER (PARTITION BY dataset, id, snapshot_date
                             ORDER BY scraped DESC NULLS LAST, price DESC NULLS LAST) = 1),
calendar AS (
  SELECT dataset, snapshot_date, row_number() OVER w AS number, lead(snapshot_date) OVER w AS next_date
  FROM (SELECT DISTINCT dataset, snapshot_date FROM c) AS d
  WINDOW w AS (PARTITION BY dataset ORDER BY snapshot_date)),
seen AS (
  SELECT l.*, number, next_date,
    number - row_number() OVER (PARTITION BY dataset, id, price ORDER BY number) AS run
  FROM lines AS l JOIN calendar USING (dataset, snapshot_date)),
runs AS (
  SELECT dataset, id, price, min(snapshot_date) AS valid_from, max(number) AS last, count(*) AS n_snapshots
  FROM seen GROUP BY dataset, id, price, run)
SELECT r.dataset, r.id, valid_from, k.next_date AS valid_to, r.price, n_snapshots,
  CASE WHEN k.next_date IS NULL THEN NULL WHEN s.id IS NULL THEN 'gone' ELSE 'changed' END AS ended_by
FROM runs AS r
JOIN calendar AS k ON k.dataset = r.dataset AND k.number = r.last
LEFT JOIN seen AS s ON s.dataset = r.dataset AND s.id = r.id AND s.number = r.last + 1
