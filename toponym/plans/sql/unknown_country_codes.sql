WITH lookup AS (SELECT c, arg_min(fips, rnk) AS fips FROM (
    SELECT fips_code AS c, fips_code AS fips, 1 AS rnk FROM country_codes
    UNION ALL SELECT iso3_code, min(fips_code), 2 FROM country_codes GROUP BY iso3_code
    UNION ALL SELECT iso2_code, min(fips_code), 3 FROM country_codes GROUP BY iso2_code HAVING count(DISTINCT fips_code) = 1)
  WHERE c IS NOT NULL GROUP BY c),
per_code AS (SELECT country_code, count(DISTINCT record_id) AS records FROM place_records GROUP BY country_code)
SELECT p.country_code, p.records, l.fips AS known_as FROM per_code p LEFT JOIN lookup l ON upper(trim(p.country_code, ' ')) = l.c
WHERE NOT EXISTS (SELECT 1 FROM gazetteer g WHERE g.cc_fips = p.country_code)
