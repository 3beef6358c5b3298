-- What a rebuilt catalogue links to each title. Its surrogate ids are free and so left out.
SELECT tconst, primary_title,
       (SELECT count(*) FROM {{normalise_content_genre}} WHERE tconst = own.tconst) AS genre_count,
       (SELECT count(*) FROM {{normalise_titles}} WHERE tconst = own.tconst) AS title_count,
       person_count, director_count
FROM {{normalise_contents}} own
JOIN (SELECT tconst, count(*) AS person_count,
             count(*) FILTER (profession = 'director') AS director_count
      FROM {{normalise_person_content}} GROUP BY tconst) USING (tconst)
