-- Trimmed money text with NULL replaced by '0'.
SELECT id, source_file, coalesce(trim(price, ' '), '0') AS price, coalesce(trim(weekly_price, ' '), '0') AS weekly_price, coalesce(trim(monthly_price, ' '), '0') AS monthly_price, coalesce(trim(security_deposit, ' '), '0') AS security_deposit, coalesce(trim(cleaning_fee, ' '), '0') AS cleaning_fee, coalesce(trim(extra_people, ' '), '0') AS extra_people
FROM {{staged_lines}} AS s
