SELECT (row_number() OVER (ORDER BY round(weighted_rating, 6) DESC, tconst))::INTEGER AS rank, *
FROM (SELECT tconst, primary_title, average_rating, num_votes,
             (num_votes * average_rating + 50000 * avg(average_rating) OVER ())
                 / (num_votes + 50000) AS weighted_rating
      FROM stored_contents
      WHERE type = 'movie' AND average_rating IS NOT NULL AND num_votes > 0)
QUALIFY rank <= 250
