-- Staged zip codes as a struct: the whole number, or else the text unchanged.
SELECT id, source_file,
  CASE WHEN zipcode IS NULL THEN NULL
       ELSE struct_pack(
         long := CASE WHEN regexp_full_match(trim(zipcode, ' '), '[0-9]+') THEN TRY_CAST(trim(zipcode, ' ') AS BIGINT) END,
         string := CASE WHEN regexp_full_match(trim(zipcode, ' '), '[0-9]+') AND TRY_CAST(trim(zipcode, ' ') AS BIGINT) IS NOT NULL
                        THEN NULL ELSE zipcode END) END AS zipcode
FROM {{staged_lines}} AS s
