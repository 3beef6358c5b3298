SELECT (row_number() OVER (ORDER BY average_rating DESC NULLS FIRST, tconst))::INTEGER AS rank,
       tconst, primary_title, average_rating
FROM stored_contents
WHERE type = 'movie' AND num_votes > 50000
QUALIFY rank <= 250
