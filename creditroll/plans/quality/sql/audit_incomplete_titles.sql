SELECT tconst, count(DISTINCT ordering_x) AS alternative_titles,
       count(DISTINCT ordering_y) AS credits,
       count(DISTINCT [ordering_x, ordering_y]) AS found_pairs,
       alternative_titles * credits - found_pairs AS missing_pairs
FROM {{typed_feed}}
WHERE tconst LIKE 'tt%' AND ordering_x IS NOT NULL AND ordering_y IS NOT NULL
GROUP BY tconst
HAVING missing_pairs > 0
