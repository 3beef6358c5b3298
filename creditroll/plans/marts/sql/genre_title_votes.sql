SELECT genre, tconst, line_no AS first_line_no, num_votes
FROM (SELECT unnest(string_split(genres, ',')) AS genre, * FROM {{typed_feed}})
QUALIFY row_number() OVER (PARTITION BY genre, tconst ORDER BY line_no) = 1
