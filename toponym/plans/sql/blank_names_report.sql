SELECT city, count(DISTINCT record_id) AS records FROM place_records WHERE city IS NULL OR trim(regexp_replace(replace(translate(array_to_string(list_transform(string_split(lower(city), ' '), lambda w: upper(w[1]) || w[2:]), ' '), '!"#$%&''()*+,-./:;<=>?@\^_`{|}~', '                              '), 'avenue', ' '), '[ \t\n\r\x0B\f]+', ' ', 'g'), ' ') = '' GROUP BY city
