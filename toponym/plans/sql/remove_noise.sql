SELECT city, replace(city, 'avenue', ' ') AS value FROM (SELECT DISTINCT city FROM place_records)
