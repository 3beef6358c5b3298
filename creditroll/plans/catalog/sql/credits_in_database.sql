-- The credits of a database that held the stored entities and took the feed. New ids are free.
SELECT tconst, nconst, coalesce(stored.primary_title, content.primary_title) AS primary_title,
       coalesce(stored_persons.name, person.name) AS name, profession,
       (SELECT count(*) FROM {{normalise_content_genre}} WHERE tconst = own.tconst) AS genre_count,
       (SELECT count(*) FROM {{normalise_titles}} WHERE tconst = own.tconst) AS title_count,
       (SELECT count(*) FROM {{normalise_person_profession}} WHERE nconst = own.nconst)
           AS profession_count
FROM {{normalise_person_content}} own
JOIN {{normalise_contents}} content USING (tconst)
JOIN {{normalise_persons}} person USING (nconst)
LEFT JOIN stored_contents stored USING (tconst)
LEFT JOIN stored_persons USING (nconst)
