WITH newest AS (
    SELECT * FROM {{typed_updates}}
    WHERE tconst LIKE 'tt%' AND changed_at IS NOT NULL AND num_votes IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY changed_at DESC, update_id DESC) = 1)
SELECT genre, count(*) AS titles, sum(num_votes)::BIGINT AS num_votes
FROM (SELECT DISTINCT tconst, num_votes, unnest(string_split(genres, ',')) AS genre FROM newest)
GROUP BY genre
