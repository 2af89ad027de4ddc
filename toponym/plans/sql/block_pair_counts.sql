WITH keys AS (SELECT DISTINCT country_code AS Input_CountryCode, trim(regexp_replace(replace(translate(array_to_string(list_transform(string_split(lower(city), ' '), lambda w: upper(w[1]) || w[2:]), ' '), '!"#$%&''()*+,-./:;<=>?@\^_`{|}~', '                              '), 'avenue', ' '), '[ \t\n\r\x0B\f]+', ' ', 'g'), ' ') AS normalized_city FROM place_records),
gaz AS (SELECT DISTINCT cc_fips AS Output_CountryCode, trim(regexp_replace(replace(translate(array_to_string(list_transform(string_split(lower(full_name_nd), ' '), lambda w: upper(w[1]) || w[2:]), ' '), '!"#$%&''()*+,-./:;<=>?@\^_`{|}~', '                              '), 'avenue', ' '), '[ \t\n\r\x0B\f]+', ' ', 'g'), ' ') AS normalized_geo_city FROM gazetteer),
residue AS (SELECT k.* FROM keys k WHERE NOT EXISTS (SELECT 1 FROM gaz g WHERE g.Output_CountryCode = k.Input_CountryCode AND g.normalized_geo_city = k.normalized_city)),
r AS (SELECT Input_CountryCode AS country_code, count(*) AS residue_keys FROM residue WHERE Input_CountryCode IS NOT NULL AND normalized_city IS NOT NULL GROUP BY 1),
g AS (SELECT Output_CountryCode AS country_code, count(*) AS gazetteer_keys FROM gaz GROUP BY 1)
SELECT r.country_code, r.residue_keys, coalesce(g.gazetteer_keys, 0) AS gazetteer_keys, r.residue_keys * coalesce(g.gazetteer_keys, 0) AS pairs FROM r LEFT JOIN g ON r.country_code = g.country_code
