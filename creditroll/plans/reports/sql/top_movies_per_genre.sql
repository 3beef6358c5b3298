SELECT genre,
       (row_number() OVER (PARTITION BY genre
                           ORDER BY average_rating DESC, tconst))::INTEGER AS rank,
       tconst, primary_title, average_rating, num_votes
FROM {{contents_by_genre}}
WHERE type = 'movie' AND num_votes > 50000 AND average_rating IS NOT NULL
QUALIFY rank <= 10
