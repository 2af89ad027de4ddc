SELECT Output_CountryCode, Output_City, trim(regexp_replace(replace(translate(array_to_string(list_transform(string_split(lower(Output_City), ' '), lambda w: upper(w[1]) || w[2:]), ' '), '!"#$%&''()*+,-./:;<=>?@\^_`{|}~', '                              '), 'avenue', ' '), '[ \t\n\r\x0B\f]+', ' ', 'g'), ' ') AS normalized_geo_city FROM (SELECT DISTINCT cc_fips AS Output_CountryCode, full_name_nd AS Output_City FROM gazetteer)
