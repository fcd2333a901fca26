-- Square feet and weekly and monthly prices with NULL filled by the current-row mean.
SELECT id, dataset,
  coalesce(CAST(square_feet AS DOUBLE), (SELECT avg(CAST(square_feet AS DOUBLE)) FROM {{current_listings}} AS a)) AS square_feet,
  coalesce(CAST(monthly_price AS DOUBLE), (SELECT avg(CAST(monthly_price AS DOUBLE)) FROM {{current_listings}} AS a)) AS monthly_price,
  coalesce(CAST(weekly_price AS DOUBLE), (SELECT avg(CAST(weekly_price AS DOUBLE)) FROM {{current_listings}} AS a)) AS weekly_price
FROM {{current_listings}} AS c
