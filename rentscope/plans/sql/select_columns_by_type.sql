-- Text and numeric columns of the curated schema with their positions.
SELECT column_name, kind, CAST(position AS INTEGER) AS position FROM (VALUES
  ('id', 'numeric', 0),
  ('host_id', 'numeric', 2),
  ('host_name', 'string', 3),
  ('host_since', 'string', 4),
  ('host_response_time', 'string', 5),
  ('host_response_rate', 'numeric', 6),
  ('host_acceptance_rate', 'string', 7),
  ('host_neighbourhood', 'string', 8),
  ('host_total_listings_count', 'numeric', 9),
  ('host_identity_verified', 'string', 10),
  ('neighbourhood_group_cleansed', 'string', 11),
  ('city', 'string', 12),
  ('state', 'string', 13),
  ('zipcode', 'numeric', 14),
  ('country_code', 'string', 15),
  ('country', 'string', 16),
  ('latitude', 'numeric', 17),
  ('longitude', 'numeric', 18),
  ('property_type', 'string', 19),
  ('room_type', 'string', 20),
  ('accommodates', 'numeric', 21),
  ('bathrooms', 'numeric', 22),
  ('bedrooms', 'numeric', 23),
  ('beds', 'numeric', 24),
  ('bed_type', 'string', 25),
  ('square_feet', 'numeric', 26),
  ('price', 'numeric', 27),
  ('weekly_price', 'numeric', 28),
  ('monthly_price', 'numeric', 29),
  ('security_deposit', 'numeric', 30),
  ('cleaning_fee', 'numeric', 31),
  ('guests_included', 'numeric', 32),
  ('extra_people', 'numeric', 33),
  ('calendar_last_scraped', 'string', 34),
  ('number_of_reviews', 'numeric', 35),
  ('review_scores_value', 'numeric', 38),
  ('instant_bookable', 'string', 39),
  ('is_business_travel_ready', 'string', 40),
  ('cancellation_policy', 'string', 41),
  ('dataset', 'string', 42)) AS t(column_name, kind, position)
