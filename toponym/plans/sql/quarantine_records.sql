SELECT record_id, CASE WHEN country_code IS NULL THEN 'null_country'
  WHEN country_code NOT IN (SELECT fips_code FROM country_codes) THEN 'unknown_country'
  WHEN city IS NULL THEN 'null_city' WHEN trim(regexp_replace(replace(translate(array_to_string(list_transform(string_split(lower(city), ' '), lambda w: upper(w[1]) || w[2:]), ' '), '!"#$%&''()*+,-./:;<=>?@\^_`{|}~', '                              '), 'avenue', ' '), '[ \t\n\r\x0B\f]+', ' ', 'g'), ' ') = '' THEN 'blank_city' END AS reason
FROM (SELECT DISTINCT record_id, country_code, city FROM place_records)
