-- Staged rows projected onto the 42-column mapping, typed without cleaning.
SELECT id,
  CASE WHEN regexp_full_match(last_scraped, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(last_scraped, '%Y-%m-%d') AS TIMESTAMP) END AS last_scraped,
  host_id,
  host_name,
  host_since,
  host_response_time,
  CASE WHEN regexp_full_match(trim(host_response_rate, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(host_response_rate, ' ') AS FLOAT) END AS host_response_rate,
  host_acceptance_rate,
  host_neighbourhood,
  host_total_listings_count,
  host_identity_verified,
  neighbourhood_group_cleansed,
  city,
  state,
  CASE WHEN regexp_full_match(trim(zipcode, ' '), '[0-9]+') THEN TRY_CAST(trim(zipcode, ' ') AS BIGINT) END AS zipcode,
  country_code,
  country,
  latitude,
  longitude,
  property_type,
  room_type,
  accommodates,
  bathrooms,
  bedrooms,
  beds,
  bed_type,
  square_feet,
  CASE WHEN regexp_full_match(trim(price, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(price, ' ') AS FLOAT) END AS price,
  CASE WHEN regexp_full_match(trim(weekly_price, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(weekly_price, ' ') AS FLOAT) END AS weekly_price,
  CASE WHEN regexp_full_match(trim(monthly_price, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(monthly_price, ' ') AS FLOAT) END AS monthly_price,
  CASE WHEN regexp_full_match(trim(security_deposit, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(security_deposit, ' ') AS FLOAT) END AS security_deposit,
  CASE WHEN regexp_full_match(trim(cleaning_fee, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(cleaning_fee, ' ') AS FLOAT) END AS cleaning_fee,
  guests_included,
  CASE WHEN regexp_full_match(trim(extra_people, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(extra_people, ' ') AS FLOAT) END AS extra_people,
  calendar_last_scraped,
  number_of_reviews,
  CASE WHEN regexp_full_match(first_review, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(first_review, '%Y-%m-%d') AS TIMESTAMP) END AS first_review,
  CASE WHEN regexp_full_match(last_review, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(last_review, '%Y-%m-%d') AS TIMESTAMP) END AS last_review,
  review_scores_value,
  instant_bookable,
  is_business_travel_ready,
  cancellation_policy
FROM {{staged_lines}} AS s
