-- Current rows without identity, host, place and date columns; id kept.
SELECT id, host_response_rate, host_acceptance_rate, host_total_listings_count,
  neighbourhood_group_cleansed, property_type, room_type, accommodates, bathrooms, bedrooms, beds,
  bed_type, square_feet, price, weekly_price, monthly_price, security_deposit, cleaning_fee,
  guests_included, extra_people, calendar_last_scraped, number_of_reviews, review_scores_value,
  instant_bookable, is_business_travel_ready, cancellation_policy
FROM {{current_listings}} AS c
