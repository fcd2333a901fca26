-- Anchors of the first table per page whose class list holds a known dataset slug.
WITH slugs AS (
  SELECT DISTINCT dataset FROM (
    SELECT NULLIF(regexp_extract(source_file, 'landing/([^/]+)/([^/]+)/', 1), '') AS dataset FROM listings_raw
    UNION SELECT dataset FROM snapshot_manifest) AS s
  WHERE dataset IS NOT NULL),
tables AS (
  SELECT page_id, t.pos AS table_pos, t.attrs, t.body FROM (
    SELECT page_id, unnest(list_zip(
        generate_series(0, len(regexp_extract_all(html, '(?is)<table\b([^>]*)>(.*?)</table\s*>', 1)) - 1),
        regexp_extract_all(html, '(?is)<table\b([^>]*)>(.*?)</table\s*>', 1),
        regexp_extract_all(html, '(?is)<table\b([^>]*)>(.*?)</table\s*>', 2))) AS z
    FROM index_pages) AS x,
  LATERAL (SELECT z[1] AS pos, z[2] AS attrs, z[3] AS body) AS t),
classes AS (
  SELECT page_id, table_pos, body, unnest(string_split_regex(trim(
    coalesce(NULLIF(regexp_extract(attrs, '(?is)\bclass\s*=\s*"([^"]*)"', 1), ''),
             NULLIF(regexp_extract(attrs, '(?is)\bclass\s*=\s*''([^'']*)''', 1), ''),
             regexp_extract(attrs, '(?is)\bclass\s*=\s*([^\s"''>]+)', 1))), '\s+')) AS dataset
  FROM tables),
chosen AS (
  SELECT page_id, dataset, body FROM (
    SELECT c.*, min(table_pos) OVER (PARTITION BY page_id, dataset) AS first_pos
    FROM classes c WHERE dataset IN (SELECT dataset FROM slugs)) AS f
  WHERE table_pos = first_pos
  QUALIFY row_number() OVER (PARTITION BY page_id, dataset ORDER BY table_pos) = 1),
hrefs AS (
  SELECT page_id, dataset, regexp_extract_all(body, '(?is)<a\b[^>]*?\bhref\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1) AS raw
  FROM chosen)
SELECT page_id, dataset, CAST(i - 1 AS INTEGER) AS pos,
  replace(regexp_replace(raw[i], '^["'']|["'']$', '', 'g'), '&amp;', '&') AS href
FROM hrefs, LATERAL generate_series(1, len(raw)) AS g(i)
