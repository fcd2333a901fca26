-- Links to detailed listings files ('.' in the pattern matches any character).
SELECT * FROM {{index_links}} AS l WHERE regexp_matches(href, 'listings.csv.gz')
