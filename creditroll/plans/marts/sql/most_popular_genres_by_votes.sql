SELECT *, (row_number() OVER (ORDER BY num_votes DESC NULLS FIRST, genre))::INTEGER AS rank
FROM (SELECT genre, sum(num_votes)::BIGINT AS num_votes FROM {{genre_title_votes}} GROUP BY genre)
