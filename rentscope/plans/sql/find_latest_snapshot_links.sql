-- Per dataset the listings link with the newest snapshot date over all pages.
WITH dated AS (
  SELECT l.*, p.fetched_at,
    CASE WHEN regexp_full_match(coalesce(string_split(href, '/')[7], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(string_split(href, '/')[7], '%Y-%m-%d') AS DATE) END AS snapshot_date
  FROM {{index_links}} AS l JOIN index_pages p USING (page_id)
  WHERE regexp_matches(href, 'listings.csv.gz'))
SELECT dataset, href, snapshot_date, strftime(snapshot_date, '%Y-%m-%d') || '.csv' AS file_name, page_id
FROM dated WHERE snapshot_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dataset
                           ORDER BY snapshot_date DESC, fetched_at DESC, page_id, pos) = 1
