SELECT (row_number() OVER (ORDER BY number_of_contents DESC, genre))::INTEGER AS rank, *
FROM (SELECT genre, count(*) AS number_of_contents FROM {{contents_by_genre}} GROUP BY genre)
