WITH keys AS (SELECT DISTINCT country_code AS Input_CountryCode, trim(regexp_replace(replace(translate(array_to_string(list_transform(string_split(lower(city), ' '), lambda w: upper(w[1]) || w[2:]), ' '), '!"#$%&''()*+,-./:;<=>?@\^_`{|}~', '                              '), 'avenue', ' '), '[ \t\n\r\x0B\f]+', ' ', 'g'), ' ') AS normalized_city FROM place_records),
gaz AS (SELECT DISTINCT cc_fips AS Output_CountryCode, trim(regexp_replace(replace(translate(array_to_string(list_transform(string_split(lower(full_name_nd), ' '), lambda w: upper(w[1]) || w[2:]), ' '), '!"#$%&''()*+,-./:;<=>?@\^_`{|}~', '                              '), 'avenue', ' '), '[ \t\n\r\x0B\f]+', ' ', 'g'), ' ') AS normalized_geo_city FROM gazetteer),
residue AS (SELECT k.* FROM keys k WHERE NOT EXISTS (SELECT 1 FROM gaz g WHERE g.Output_CountryCode = k.Input_CountryCode AND g.normalized_geo_city = k.normalized_city))
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY Input_CountryCode NULLS FIRST, normalized_city NULLS FIRST) AS INTEGER) AS rank, Input_CountryCode, normalized_city FROM residue) WHERE rank <= 10
