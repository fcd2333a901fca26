-- Staged string columns with missing-value tokens turned into NULL.
SELECT id, source_file, listing_url, last_scraped, host_name, host_since, host_response_time, host_response_rate, host_acceptance_rate, host_neighbourhood, host_identity_verified, neighbourhood_cleansed, neighbourhood_group_cleansed, city, state, zipcode, country_code, country, property_type, room_type, bed_type, price, weekly_price, monthly_price, security_deposit, cleaning_fee, extra_people, calendar_last_scraped, first_review, last_review, instant_bookable, is_business_travel_ready, cancellation_policy
FROM {{staged_lines}} AS s
