-- Raw lines without the 16 free-text columns, in upstream order.
SELECT id, listing_url, scrape_id, last_scraped, host_id, host_name, host_since, host_response_time, host_response_rate, host_acceptance_rate, host_neighbourhood, host_total_listings_count, host_identity_verified, neighbourhood_cleansed, neighbourhood_group_cleansed, city, state, zipcode, country_code, country, latitude, longitude, property_type, room_type, accommodates, bathrooms, bedrooms, beds, bed_type, square_feet, price, weekly_price, monthly_price, security_deposit, cleaning_fee, guests_included, extra_people, minimum_nights, calendar_last_scraped, number_of_reviews, first_review, last_review, review_scores_value, instant_bookable, is_business_travel_ready, cancellation_policy, source_file, landed_at
FROM listings_raw
