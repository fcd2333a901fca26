-- Every raw line in curated form.
SELECT * FROM {{curated_listings}} AS c
