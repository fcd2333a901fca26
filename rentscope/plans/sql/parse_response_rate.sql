-- Response rate on the 0-100 scale.
SELECT id, source_file, CASE WHEN regexp_full_match(regexp_replace(trim(host_response_rate, ' '), '[^0-9.+]', '', 'g'), '[+]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(regexp_replace(trim(host_response_rate, ' '), '[^0-9.+]', '', 'g') AS FLOAT) END AS host_response_rate
FROM {{staged_lines}} AS s
