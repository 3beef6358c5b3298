SELECT 'genre_titles' AS report, genre AS name, rank AS first_rank,
       number_of_contents::DOUBLE AS value
FROM {{most_popular_genres}}
UNION ALL SELECT 'genre_votes', genre, rank, num_votes FROM {{most_popular_genres_by_votes}}
