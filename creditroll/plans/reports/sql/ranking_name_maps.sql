WITH entries AS (
    SELECT 'worst_actors' AS report, name, rank, avg_rating AS value FROM {{top_worst_actors}}
    UNION ALL SELECT 'top_directors', name, rank, number_of_movies FROM {{top_directors_by_movies}}
    UNION ALL SELECT 'top250', primary_title, rank, average_rating FROM {{movies_top250}})
SELECT report, name, min(rank) AS first_rank, last(value ORDER BY rank) AS value
FROM entries GROUP BY report, name
