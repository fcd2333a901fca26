-- Money and response-rate text with surrounding spaces removed.
SELECT id, source_file, trim(price, ' ') AS price, trim(weekly_price, ' ') AS weekly_price, trim(monthly_price, ' ') AS monthly_price, trim(security_deposit, ' ') AS security_deposit, trim(cleaning_fee, ' ') AS cleaning_fee, trim(extra_people, ' ') AS extra_people, trim(host_response_rate, ' ') AS host_response_rate
FROM {{staged_lines}} AS s
