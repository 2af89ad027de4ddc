SELECT city, trim(regexp_replace(city, '[ \t\n\r\x0B\f]+', ' ', 'g'), ' ') AS value FROM (SELECT DISTINCT city FROM place_records)
