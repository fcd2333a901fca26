-- The eleven prepared features as one array of doubles per row, beside the price label.
SELECT id,
  [CAST(neighbourhood_group_cleansed AS DOUBLE), bedrooms, beds, bathrooms,
   CAST(accommodates AS DOUBLE), cleaning_fee, CAST(property_type AS DOUBLE),
   CAST(room_type AS DOUBLE), CAST(cancellation_policy AS DOUBLE), CAST(bed_type AS DOUBLE),
   CAST(guests_included AS DOUBLE)] AS features,
  price AS label
FROM {{prepared_frame}} AS p
