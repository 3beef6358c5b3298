WITH contents AS {{normalise_contents}},
credits AS (SELECT * FROM {{normalise_person_content}} JOIN contents USING (tconst)),
figures (report, entry, value, size) AS (
    SELECT 'worst_actors', nconst, avg(average_rating), 10 FROM credits
    WHERE profession IN ('actor', 'actress') GROUP BY nconst
    UNION ALL
    SELECT 'top_directors', nconst, count(*), 10 FROM credits
    WHERE profession = 'director' AND type = 'movie' GROUP BY nconst
    UNION ALL
    SELECT 'top250', tconst, average_rating, 250 FROM contents
    WHERE type = 'movie' AND num_votes > 50000
    UNION ALL
    SELECT 'genre_titles', genre, count(*), NULL FROM {{normalise_content_genre}} GROUP BY genre
    UNION ALL
    SELECT 'genre_votes', genre, num_votes, NULL FROM {{most_popular_genres_by_votes}})
SELECT report,
       (row_number() OVER (
           PARTITION BY report
           ORDER BY if(report = 'worst_actors', coalesce(round(value, 6), 'inf'), -value)
                    NULLS FIRST, entry))::INTEGER AS rank,
       entry, value
FROM figures
QUALIFY size IS NULL OR rank <= size
