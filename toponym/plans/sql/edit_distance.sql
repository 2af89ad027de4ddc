SELECT review_id, CAST(list_reduce(range(1, length(input_city) + 1), lambda prev, i: list_reduce(range(1, length(candidate_name) + 1), lambda acc, j: list_append(acc, least(prev[j + 1] + 1, acc[j] + 1, prev[j] + CASE WHEN substring(input_city, i, 1) = substring(candidate_name, j, 1) THEN 0 ELSE 1 END)), [i]), range(0, length(candidate_name) + 1))[length(candidate_name) + 1] AS INTEGER) AS edits FROM match_reviews
