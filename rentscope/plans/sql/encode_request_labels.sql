-- Dictionary codes of the four form labels of each distinct request.
WITH d AS (SELECT DISTINCT column_name, label, CAST(code AS INTEGER) AS code FROM label_codes),
q AS (SELECT DISTINCT request_id, neighbourhood_group_cleansed, property_type, cancellation_policy, bed_type FROM quote_requests)
SELECT q.request_id, d1.code AS neighbourhood_group_code, d2.code AS property_type_code,
  d3.code AS cancellation_policy_code, d4.code AS bed_type_code
FROM q
LEFT JOIN d d1 ON d1.column_name = 'neighbourhood_group_cleansed' AND d1.label = q.neighbourhood_group_cleansed
LEFT JOIN d d2 ON d2.column_name = 'property_type' AND d2.label = q.property_type
LEFT JOIN d d3 ON d3.column_name = 'cancellation_policy' AND d3.label = q.cancellation_policy
LEFT JOIN d d4 ON d4.column_name = 'bed_type' AND d4.label = q.bed_type
