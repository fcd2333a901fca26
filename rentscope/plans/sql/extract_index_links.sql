-- Download links in each city's first table of every fetched index page.
SELECT * FROM {{index_links}} AS l
