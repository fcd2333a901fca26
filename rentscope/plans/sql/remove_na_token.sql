-- Stripped weekly price with 'N/A' deleted.
SELECT id, source_file, replace(regexp_replace(coalesce(trim(weekly_price, ' '), '0'), '[^0-9.*?+]', '', 'g'), 'N/A', '') AS weekly_price
FROM {{staged_lines}} AS s
