-- Curated rows of every raw line, cleaned and typed; the run date is today.
SELECT
  id AS id,
  CASE WHEN regexp_full_match(coalesce(last_scraped, strftime(current_date, '%Y-%m-%d')), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(coalesce(last_scraped, strftime(current_date, '%Y-%m-%d')), '%Y-%m-%d') AS TIMESTAMP) END AS last_scraped,
  host_id AS host_id,
  host_name AS host_name,
  host_since AS host_since,
  host_response_time AS host_response_time,
  CASE WHEN regexp_full_match(regexp_replace(trim(host_response_rate, ' '), '[^0-9.+]', '', 'g'), '[+]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(regexp_replace(trim(host_response_rate, ' '), '[^0-9.+]', '', 'g') AS FLOAT) END AS host_response_rate,
  host_acceptance_rate AS host_acceptance_rate,
  host_neighbourhood AS host_neighbourhood,
  host_total_listings_count AS host_total_listings_count,
  host_identity_verified AS host_identity_verified,
  neighbourhood_group_cleansed AS neighbourhood_group_cleansed,
  city AS city,
  state AS state,
  CASE WHEN regexp_full_match(trim(zipcode, ' '), '[0-9]+') THEN TRY_CAST(trim(zipcode, ' ') AS BIGINT) END AS zipcode,
  country_code AS country_code,
  country AS country,
  latitude AS latitude,
  longitude AS longitude,
  property_type AS property_type,
  room_type AS room_type,
  accommodates AS accommodates,
  bathrooms AS bathrooms,
  bedrooms AS bedrooms,
  beds AS beds,
  bed_type AS bed_type,
  square_feet AS square_feet,
  CASE WHEN regexp_full_match(regexp_replace(coalesce(trim(price, ' '), '0'), '[^0-9.*?+]', '', 'g'), '[+]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(regexp_replace(coalesce(trim(price, ' '), '0'), '[^0-9.*?+]', '', 'g') AS FLOAT) END AS price,
  CASE WHEN regexp_full_match(replace(regexp_replace(coalesce(trim(weekly_price, ' '), '0'), '[^0-9.*?+]', '', 'g'), 'N/A', ''), '[+]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(regexp_replace(coalesce(trim(weekly_price, ' '), '0'), '[^0-9.*?+]', '', 'g'), 'N/A', '') AS FLOAT) END AS weekly_price,
  CASE WHEN regexp_full_match(regexp_replace(coalesce(trim(monthly_price, ' '), '0'), '[^0-9.*?+]', '', 'g'), '[+]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(regexp_replace(coalesce(trim(monthly_price, ' '), '0'), '[^0-9.*?+]', '', 'g') AS FLOAT) END AS monthly_price,
  CASE WHEN regexp_full_match(regexp_replace(coalesce(trim(security_deposit, ' '), '0'), '[^0-9.*?+]', '', 'g'), '[+]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(regexp_replace(coalesce(trim(security_deposit, ' '), '0'), '[^0-9.*?+]', '', 'g') AS FLOAT) END AS security_deposit,
  CASE WHEN regexp_full_match(regexp_replace(coalesce(trim(cleaning_fee, ' '), '0'), '[^0-9.*?+]', '', 'g'), '[+]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(regexp_replace(coalesce(trim(cleaning_fee, ' '), '0'), '[^0-9.*?+]', '', 'g') AS FLOAT) END AS cleaning_fee,
  guests_included AS guests_included,
  CASE WHEN regexp_full_match(regexp_replace(coalesce(trim(extra_people, ' '), '0'), '[^0-9.*?+]', '', 'g'), '[+]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(regexp_replace(coalesce(trim(extra_people, ' '), '0'), '[^0-9.*?+]', '', 'g') AS FLOAT) END AS extra_people,
  calendar_last_scraped AS calendar_last_scraped,
  number_of_reviews AS number_of_reviews,
  CASE WHEN regexp_full_match(first_review, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(first_review, '%Y-%m-%d') AS TIMESTAMP) END AS first_review,
  CASE WHEN regexp_full_match(last_review, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(last_review, '%Y-%m-%d') AS TIMESTAMP) END AS last_review,
  review_scores_value AS review_scores_value,
  instant_bookable AS instant_bookable,
  is_business_travel_ready AS is_business_travel_ready,
  cancellation_policy AS cancellation_policy,
  NULLIF(regexp_extract(source_file, 'landing/([^/]+)/([^/]+)/', 1), '') AS dataset,
  CASE WHEN regexp_full_match(regexp_extract(source_file, 'landing/([^/]+)/([^/]+)/', 2), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(regexp_extract(source_file, 'landing/([^/]+)/([^/]+)/', 2), '%Y-%m-%d') AS DATE) END AS snapshot_date
FROM {{staged_lines}} AS s
