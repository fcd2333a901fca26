-- Scrape and review dates as midnight timestamps.
SELECT id, source_file, CASE WHEN regexp_full_match(coalesce(last_scraped, strftime(current_date, '%Y-%m-%d')), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(coalesce(last_scraped, strftime(current_date, '%Y-%m-%d')), '%Y-%m-%d') AS TIMESTAMP) END AS last_scraped, CASE WHEN regexp_full_match(first_review, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(first_review, '%Y-%m-%d') AS TIMESTAMP) END AS first_review, CASE WHEN regexp_full_match(last_review, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(last_review, '%Y-%m-%d') AS TIMESTAMP) END AS last_review
FROM {{staged_lines}} AS s
