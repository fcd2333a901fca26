-- One typed row per distinct request.
SELECT request_id, neighbourhood_group_cleansed,
  CASE WHEN regexp_full_match(trim(bedrooms, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(bedrooms, ' ') AS DOUBLE) END AS bedrooms,
  CASE WHEN regexp_full_match(trim(beds, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(beds, ' ') AS DOUBLE) END AS beds,
  CASE WHEN regexp_full_match(trim(bathrooms, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(bathrooms, ' ') AS DOUBLE) END AS bathrooms,
  CASE WHEN regexp_full_match(trim(accommodates, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(accommodates, ' ') AS BIGINT) END AS accommodates,
  CASE WHEN regexp_full_match(trim(cleaning_fee, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(cleaning_fee, ' ') AS DOUBLE) END AS cleaning_fee,
  property_type, cancellation_policy, bed_type,
  CASE WHEN regexp_full_match(trim(guests_included, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(guests_included, ' ') AS BIGINT) END AS guests_included
FROM (SELECT DISTINCT * EXCLUDE (submitted_at) FROM quote_requests) AS q
