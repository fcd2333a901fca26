-- Scrape date text, NULL replaced by the run date (today).
SELECT id, source_file, coalesce(last_scraped, strftime(current_date, '%Y-%m-%d')) AS last_scraped
FROM {{staged_lines}} AS s
