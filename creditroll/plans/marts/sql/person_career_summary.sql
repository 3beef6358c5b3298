WITH careers AS (
    SELECT person_id, count(*) AS credits, count(*) FILTER (type = 'movie') AS movies,
           count(*) FILTER (is_known_for) AS known_for, sum(num_votes)::BIGINT AS total_votes,
           avg(average_rating) AS avg_rating,
           first(tconst ORDER BY average_rating DESC, tconst) FILTER (average_rating IS NOT NULL)
               AS best_tconst,
           first(role ORDER BY role_credits DESC, role) AS main_role
    FROM (SELECT *, count(*) OVER (PARTITION BY person_id, role) AS role_credits
          FROM {{named_credits}})
    GROUP BY person_id)
SELECT nconst, name, coalesce(credits, 0) AS credits, coalesce(movies, 0) AS movies,
       coalesce(known_for, 0) AS known_for, coalesce(total_votes, 0) AS total_votes,
       avg_rating, best_tconst, main_role
FROM stored_persons LEFT JOIN careers USING (person_id)
