-- Filled money text keeping only ASCII digits, '.', '*', '?' and '+'.
SELECT id, source_file, regexp_replace(coalesce(trim(price, ' '), '0'), '[^0-9.*?+]', '', 'g') AS price, regexp_replace(coalesce(trim(weekly_price, ' '), '0'), '[^0-9.*?+]', '', 'g') AS weekly_price, regexp_replace(coalesce(trim(monthly_price, ' '), '0'), '[^0-9.*?+]', '', 'g') AS monthly_price, regexp_replace(coalesce(trim(security_deposit, ' '), '0'), '[^0-9.*?+]', '', 'g') AS security_deposit, regexp_replace(coalesce(trim(cleaning_fee, ' '), '0'), '[^0-9.*?+]', '', 'g') AS cleaning_fee, regexp_replace(coalesce(trim(extra_people, ' '), '0'), '[^0-9.*?+]', '', 'g') AS extra_people
FROM {{staged_lines}} AS s
