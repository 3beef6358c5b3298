WITH delivered AS (
    SELECT false AS is_update, 0 AS batch_no, line_no AS position, tconst, genres, num_votes
    FROM {{typed_feed}}
    UNION ALL
    SELECT true, batch_no, update_id, tconst, genres, num_votes FROM {{typed_updates}}),
firsts AS (
    SELECT * FROM (SELECT unnest(string_split(genres, ',')) AS genre, * FROM delivered)
    QUALIFY row_number() OVER (PARTITION BY genre, tconst
                               ORDER BY is_update, batch_no, position) = 1)
SELECT genre, (sum(num_votes) FILTER (NOT is_update))::BIGINT AS votes_before,
       sum(num_votes)::BIGINT AS votes_after, count(*) FILTER (is_update) AS new_titles
FROM firsts GROUP BY genre
