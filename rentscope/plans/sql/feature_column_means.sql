-- Means of the filled columns over current rows (NaN counts as missing).
SELECT
  avg(CASE WHEN isnan(CAST(square_feet AS DOUBLE)) THEN NULL ELSE CAST(square_feet AS DOUBLE) END) AS mean_square_feet,
  avg(CASE WHEN isnan(CAST(monthly_price AS DOUBLE)) THEN NULL ELSE CAST(monthly_price AS DOUBLE) END) AS mean_monthly_price,
  avg(CASE WHEN isnan(CAST(weekly_price AS DOUBLE)) THEN NULL ELSE CAST(weekly_price AS DOUBLE) END) AS mean_weekly_price,
  avg(CASE WHEN isnan(CAST(host_response_rate AS DOUBLE)) THEN NULL ELSE CAST(host_response_rate AS DOUBLE) END) AS mean_host_response_rate,
  avg(CASE WHEN isnan(CAST(security_deposit AS DOUBLE)) THEN NULL ELSE CAST(security_deposit AS DOUBLE) END) AS mean_security_deposit,
  avg(CASE WHEN isnan(CAST(review_scores_value AS DOUBLE)) THEN NULL ELSE CAST(review_scores_value AS DOUBLE) END) AS mean_review_scores_value,
  avg(CASE WHEN isnan(CAST(cleaning_fee AS DOUBLE)) THEN NULL ELSE CAST(cleaning_fee AS DOUBLE) END) AS mean_cleaning_fee,
  avg(CASE WHEN isnan(CAST(host_total_listings_count AS DOUBLE)) THEN NULL ELSE CAST(host_total_listings_count AS DOUBLE) END) AS mean_host_total_listings_count
FROM {{current_listings}} AS c
