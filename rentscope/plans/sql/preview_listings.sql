-- First 20 current rows in a repeatable order.
SELECT CAST(row_number() OVER (ORDER BY dataset, id, last_scraped NULLS FIRST, price NULLS FIRST) AS INTEGER) AS rank,
  dataset, id, snapshot_date, last_scraped, price, property_type, room_type
FROM {{current_listings}} AS c
ORDER BY dataset, id, last_scraped NULLS FIRST, price NULLS FIRST
LIMIT 20
