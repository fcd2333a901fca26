-- Beds, bedrooms and bathrooms with NULL filled by one.
SELECT id, dataset, coalesce(beds, 1.0) AS beds, coalesce(bedrooms, 1.0) AS bedrooms,
  coalesce(bathrooms, 1.0) AS bathrooms
FROM {{current_listings}} AS c
