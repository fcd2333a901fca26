-- Host and fee columns with NULL filled by the current-row mean cut toward zero.
SELECT id, dataset,
  coalesce(CAST(host_response_rate AS DOUBLE), (SELECT trunc(avg(CAST(host_response_rate AS DOUBLE))) FROM {{current_listings}} AS a)) AS host_response_rate,
  coalesce(CAST(security_deposit AS DOUBLE), (SELECT trunc(avg(CAST(security_deposit AS DOUBLE))) FROM {{current_listings}} AS a)) AS security_deposit,
  coalesce(CAST(review_scores_value AS DOUBLE), (SELECT trunc(avg(CAST(review_scores_value AS DOUBLE))) FROM {{current_listings}} AS a)) AS review_scores_value,
  coalesce(CAST(cleaning_fee AS DOUBLE), (SELECT trunc(avg(CAST(cleaning_fee AS DOUBLE))) FROM {{current_listings}} AS a)) AS cleaning_fee,
  coalesce(CAST(host_total_listings_count AS DOUBLE), (SELECT trunc(avg(CAST(host_total_listings_count AS DOUBLE))) FROM {{current_listings}} AS a)) AS host_total_listings_count
FROM {{current_listings}} AS c
