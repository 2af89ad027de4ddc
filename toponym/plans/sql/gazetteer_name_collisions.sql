SELECT * FROM (SELECT cc_fips AS Output_CountryCode, trim(regexp_replace(replace(translate(array_to_string(list_transform(string_split(lower(full_name_nd), ' '), lambda w: upper(w[1]) || w[2:]), ' '), '!"#$%&''()*+,-./:;<=>?@\^_`{|}~', '                              '), 'avenue', ' '), '[ \t\n\r\x0B\f]+', ' ', 'g'), ' ') AS normalized_geo_city,
  count(DISTINCT full_name_nd) + max(CASE WHEN full_name_nd IS NULL THEN 1 ELSE 0 END) AS spellings, count(DISTINCT feature_id) AS places, count(*) AS names
  FROM gazetteer GROUP BY ALL) WHERE spellings > 1 OR places > 1
