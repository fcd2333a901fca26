-- Snapshot date parsed from piece 6 of each link path.
SELECT l.*,
  CASE WHEN regexp_full_match(coalesce(string_split(href, '/')[7], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN CAST(try_strptime(string_split(href, '/')[7], '%Y-%m-%d') AS DATE) END AS snapshot_date
FROM {{index_links}} AS l
