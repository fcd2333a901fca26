-- Cleaned money text as 32-bit floats.
SELECT id, source_file, CASE WHEN regexp_full_match(regexp_replace(coalesce(trim(price, ' '), '0'), '[^0-9.*?+]', '', 'g'), '[+]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(regexp_replace(coalesce(trim(price, ' '), '0'), '[^0-9.*?+]', '', 'g') AS FLOAT) END AS price, CASE WHEN regexp_full_match(regexp_replace(coalesce(trim(weekly_price, ' '), '0'), '[^0-9.*?+]', '', 'g'), '[+]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(regexp_replace(coalesce(trim(weekly_price, ' '), '0'), '[^0-9.*?+]', '', 'g') AS FLOAT) END AS weekly_price, CASE WHEN regexp_full_match(regexp_replace(coalesce(trim(monthly_price, ' '), '0'), '[^0-9.*?+]', '', 'g'), '[+]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(regexp_replace(coalesce(trim(monthly_price, ' '), '0'), '[^0-9.*?+]', '', 'g') AS FLOAT) END AS monthly_price, CASE WHEN regexp_full_match(regexp_replace(coalesce(trim(security_deposit, ' '), '0'), '[^0-9.*?+]', '', 'g'), '[+]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(regexp_replace(coalesce(trim(security_deposit, ' '), '0'), '[^0-9.*?+]', '', 'g') AS FLOAT) END AS security_deposit, CASE WHEN regexp_full_match(regexp_replace(coalesce(trim(cleaning_fee, ' '), '0'), '[^0-9.*?+]', '', 'g'), '[+]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(regexp_replace(coalesce(trim(cleaning_fee, ' '), '0'), '[^0-9.*?+]', '', 'g') AS FLOAT) END AS cleaning_fee, CASE WHEN regexp_full_match(regexp_replace(coalesce(trim(extra_people, ' '), '0'), '[^0-9.*?+]', '', 'g'), '[+]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(regexp_replace(coalesce(trim(extra_people, ' '), '0'), '[^0-9.*?+]', '', 'g') AS FLOAT) END AS extra_people
FROM {{staged_lines}} AS s
