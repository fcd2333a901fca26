-- Non-NULL count of every curated column; all-NULL columns of a non-empty table are dropped.
WITH c AS (SELECT * FROM {{curated_listings}} AS c0)
SELECT 'id' AS column_name, count(id) AS non_null, count(id) = 0 AND count(*) > 0 AS dropped FROM c
UNION ALL
SELECT 'last_scraped' AS column_name, count(last_scraped) AS non_null, count(last_scraped) = 0 AND count(*) > 0 AS dropped FROM c
UNION ALL
SELECT 'host_id' AS column_name, count(host_id) AS non_null, count(host_id) = 0 AND count(*) > 0 AS dropped FROM c
UNION ALL
SELECT 'host_name' AS column_name, count(host_name) AS non_null, count(host_name) = 0 AND count(*) > 0 AS dropped FROM c
UNION ALL
SELECT 'host_since' AS column_name, count(host_since) AS non_null, count(host_since) = 0 AND count(*) > 0 AS dropped FROM c
UNION ALL
SELECT 'host_response_time' AS column_name, count(host_response_time) AS non_null, count(host_response_time) = 0 AND count(*) > 0 AS dropped FROM c
UNION ALL
SELECT 'host_response_rate' AS column_name, count(host_response_rate) AS non_null, count(host_response_rate) = 0 AND count(*) > 0 AS dropped FROM c
UNION ALL
SELECT 'host_acceptance_rate' AS column_name, count(host_acceptance_rate) AS non_null, count(host_acceptance_rate) = 0 AND count(*) > 0 AS dropped FROM c
UNION ALL
SELECT 'host_neighbourhood' AS column_name, count(host_neighbourhood) AS non_null, count(host_neighbourhood) = 0 AND count(*) > 0 AS dropped FROM c
UNION ALL
SELECT 'host_total_listings_count' AS column_name, count(host_total_listings_count) AS non_null, count(host_total_listings_count) = 0 AND count(*) > 0 AS dropped FROM c
UNION ALL
SELECT 'host_identity_verified' AS column_name, count(host_identity_verified) AS non_null, count(host_identity_verified) = 0 AND count(*) > 0 AS dropped FROM c
UNION ALL
SELECT 'neighbourhood_group_cleansed' AS column_name, count(neighbourhood_group_cleansed) AS non_null, count(neighbourhood_group_cleansed) = 0 AND count(*) > 0 AS dropped FROM c
UNION ALL
SELECT 'city' AS column_name, count(city) AS non_null, count(city) = 0 AND count(*) > 0 AS dropped FROM c
UNION ALL
SELECT 'state' AS column_name, count(state) AS non_null, count(state) = 0 AND count(*) > 0 AS dropped FROM c
UNION ALL
SELECT 'zipcode' AS column_name, count(zipcode) AS non_null, count(zipcode) = 0 AND count(*) > 0 AS dropped FROM c
UNION ALL
SELECT 'country_code' AS column_name, count(country_code) AS non_null, count(country_code) = 0 AND count(*) > 0 AS dropped FROM c
UNION ALL
SELECT 'country' AS column_name, count(country) AS non_null, count(country) = 0 AND count(*) > 0 AS dropped FROM c
UNION ALL
SELECT 'latitude' AS column_name, count(latitude) AS non_null, count(latitude) = 0 AND count(*) > 0 AS dropped FROM c
UNION ALL
SELECT 'longitude' AS column_name, count(longitude) AS non_null, count(longitude) = 0 AND count(*) > 0 AS dropped FROM c
UNION ALL
SELECT 'property_type' AS column_name, count(property_type) AS non_null, count(property_type) = 0 AND count(*) > 0 AS dropped FROM c
UNION ALL
SELECT 'room_type' AS column_name, count(room_type) AS non_null, count(room_type) = 0 AND count(*) > 0 AS dropped FROM c
UNION ALL
SELECT 'accommodates' AS column_name, count(accommodates) AS non_null, count(accommodates) = 0 AND count(*) > 0 AS dropped FROM c
UNION ALL
SELECT 'bathrooms' AS column_name, count(bathrooms) AS non_null, count(bathrooms) = 0 AND count(*) > 0 AS dropped FROM c
UNION ALL
SELECT 'bedrooms' AS column_name, count(bedrooms) AS non_null, count(bedrooms) = 0 AND count(*) > 0 AS dropped FROM c
UNION ALL
SELECT 'beds' AS column_name, count(beds) AS non_null, count(beds) = 0 AND count(*) > 0 AS dropped FROM c
UNION ALL
SELECT 'bed_type' AS column_name, count(bed_type) AS non_null, count(bed_type) = 0 AND count(*) > 0 AS dropped FROM c
UNION ALL
SELECT 'square_feet' AS column_name, count(square_feet) AS non_null, count(square_feet) = 0 AND count(*) > 0 AS dropped FROM c
UNION ALL
SELECT 'price' AS column_name, count(price) AS non_null, count(price) = 0 AND count(*) > 0 AS dropped FROM c
UNION ALL
SELECT 'weekly_price' AS column_name, count(weekly_price) AS non_null, count(weekly_price) = 0 AND count(*) > 0 AS dropped FROM c
UNION ALL
SELECT 'monthly_price' AS column_name, count(monthly_price) AS non_null, count(monthly_price) = 0 AND count(*) > 0 AS dropped FROM c
UNION ALL
SELECT 'security_deposit' AS column_name, count(security_deposit) AS non_null, count(security_deposit) = 0 AND count(*) > 0 AS dropped FROM c
UNION ALL
SELECT 'cleaning_fee' AS column_name, count(cleaning_fee) AS non_null, count(cleaning_fee) = 0 AND count(*) > 0 AS dropped FROM c
UNION ALL
SELECT 'guests_included' AS column_name, count(guests_included) AS non_null, count(guests_included) = 0 AND count(*) > 0 AS dropped FROM c
UNION ALL
SELECT 'extra_people' AS column_name, count(extra_people) AS non_null, count(extra_people) = 0 AND count(*) > 0 AS dropped FROM c
UNION ALL
SELECT 'calendar_last_scraped' AS column_name, count(calendar_last_scraped) AS non_null, count(calendar_last_scraped) = 0 AND count(*) > 0 AS dropped FROM c
UNION ALL
SELECT 'number_of_reviews' AS column_name, count(number_of_reviews) AS non_null, count(number_of_reviews) = 0 AND count(*) > 0 AS dropped FROM c
UNION ALL
SELECT 'first_review' AS column_name, count(first_review) AS non_null, count(first_review) = 0 AND count(*) > 0 AS dropped FROM c
UNION ALL
SELECT 'last_review' AS column_name, count(last_review) AS non_null, count(last_review) = 0 AND count(*) > 0 AS dropped FROM c
UNION ALL
SELECT 'review_scores_value' AS column_name, count(review_scores_value) AS non_null, count(review_scores_value) = 0 AND count(*) > 0 AS dropped FROM c
UNION ALL
SELECT 'instant_bookable' AS column_name, count(instant_bookable) AS non_null, count(instant_bookable) = 0 AND count(*) > 0 AS dropped FROM c
UNION ALL
SELECT 'is_business_travel_ready' AS column_name, count(is_business_travel_ready) AS non_null, count(is_business_travel_ready) = 0 AND count(*) > 0 AS dropped FROM c
UNION ALL
SELECT 'cancellation_policy' AS column_name, count(cancellation_policy) AS non_null, count(cancellation_policy) = 0 AND count(*) > 0 AS dropped FROM c
UNION ALL
SELECT 'dataset' AS column_name, count(dataset) AS non_null, count(dataset) = 0 AND count(*) > 0 AS dropped FROM c
UNION ALL
SELECT 'snapshot_date' AS column_name, count(snapshot_date) AS non_null, count(snapshot_date) = 0 AND count(*) > 0 AS dropped FROM c
