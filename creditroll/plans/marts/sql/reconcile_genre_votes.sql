WITH mart AS (
    SELECT genre, count(*) AS mart_titles, sum(num_votes)::BIGINT AS mart_votes
    FROM {{genre_title_votes}} GROUP BY genre),
model AS (
    SELECT genre, count(*) AS titles, sum(num_votes)::BIGINT AS votes
    FROM {{normalise_content_genre}} JOIN {{normalise_contents}} USING (tconst) GROUP BY genre)
SELECT mart.*, coalesce(titles, 0) AS model_titles, coalesce(votes, 0) AS model_votes,
       coalesce(mart_votes, 0) - model_votes AS vote_gap
FROM mart LEFT JOIN model USING (genre)
