WITH scored AS (SELECT accepted, CASE WHEN a = b THEN 0.0 WHEN length(a) = 0 THEN NULL ELSE 100.0 * list_reduce(range(1, length(a) + 1), lambda prev, i: list_reduce(range(1, length(b) + 1), lambda acc, j: list_append(acc, least(prev[j + 1] + 1, acc[j] + 1, prev[j] + CASE WHEN substring(a, i, 1) = substring(b, j, 1) THEN 0 ELSE 1 END)), [i]), range(0, length(b) + 1))[length(b) + 1] / length(a) END AS score
  FROM (SELECT accepted, trim(regexp_replace(replace(translate(array_to_string(list_transform(string_split(lower(input_city), ' '), lambda w: upper(w[1]) || w[2:]), ' '), '!"#$%&''()*+,-./:;<=>?@\^_`{|}~', '                              '), 'avenue', ' '), '[ \t\n\r\x0B\f]+', ' ', 'g'), ' ') AS a, trim(regexp_replace(replace(translate(array_to_string(list_transform(string_split(lower(candidate_name), ' '), lambda w: upper(w[1]) || w[2:]), ' '), '!"#$%&''()*+,-./:;<=>?@\^_`{|}~', '                              '), 'avenue', ' '), '[ \t\n\r\x0B\f]+', ' ', 'g'), ' ') AS b FROM match_reviews WHERE accepted IS NOT NULL)),
tiers AS (SELECT unnest([10, 15, 20, 25, 30, 35, 40, 45]) AS tier),
counts AS (SELECT tier, sum(CASE WHEN score <= tier AND accepted THEN 1 ELSE 0 END) AS tp, sum(CASE WHEN score <= tier THEN 1 ELSE 0 END) AS flagged,
  sum(CASE WHEN accepted THEN 1 ELSE 0 END) AS positives FROM tiers, scored GROUP BY tier),
pr AS (SELECT tier, CASE WHEN flagged > 0 THEN tp / flagged END AS precision, CASE WHEN positives > 0 THEN tp / positives END AS recall FROM counts),
f AS (SELECT *, CASE WHEN precision IS NOT NULL AND recall IS NOT NULL AND precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1 FROM pr)
SELECT CAST(tier AS INTEGER) AS tier, precision, recall, f1, row_number() OVER (ORDER BY f1 DESC NULLS LAST, tier) = 1 AS chosen FROM f
