-- The model frame: id, eleven prepared features and the price.
SELECT * FROM {{prepared_frame}} AS p
