WITH credits AS (SELECT * FROM {{named_credits}} WHERE type = 'movie')
SELECT director.nconst AS director_nconst, actor.nconst AS actor_nconst, count(*) AS movies,
       avg(actor.average_rating) AS avg_rating
FROM credits director JOIN credits actor USING (content_id)
WHERE director.role = 'director' AND actor.role IN ('actor', 'actress')
GROUP BY ALL
HAVING count(*) >= 2
