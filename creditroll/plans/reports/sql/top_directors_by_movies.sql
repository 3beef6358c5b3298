SELECT (row_number() OVER (ORDER BY number_of_movies DESC, nconst))::INTEGER AS rank, *
FROM (SELECT nconst, name, count(*) AS number_of_movies FROM {{named_credits}}
      WHERE role = 'director' AND type = 'movie' GROUP BY person_id, nconst, name)
QUALIFY rank <= 10
