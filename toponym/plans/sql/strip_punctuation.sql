SELECT city, translate(city, '!"#$%&''()*+,-./:;<=>?@\^_`{|}~', '                              ') AS value FROM (SELECT DISTINCT city FROM place_records)
