WITH usable AS {{usable_rows}},
genres AS {{normalise_content_genre}},
declared AS {{normalise_person_profession}},
counts (table_name, rows_before, rows_inserted) AS (
    SELECT 'contents', (SELECT count(*) FROM stored_contents), count(*)
    FROM (SELECT tconst FROM usable EXCEPT SELECT tconst FROM stored_contents)
    UNION ALL
    SELECT 'persons', (SELECT count(*) FROM stored_persons), count(*)
    FROM (SELECT nconst FROM usable EXCEPT SELECT nconst FROM stored_persons)
    UNION ALL
    SELECT 'genres', (SELECT count(*) FROM stored_genres), count(*)
    FROM (SELECT genre FROM genres EXCEPT SELECT name FROM stored_genres)
    UNION ALL
    SELECT 'professions', (SELECT count(*) FROM stored_professions), count(*)
    FROM (SELECT profession FROM declared UNION SELECT category FROM usable
          EXCEPT SELECT name FROM stored_professions)
    UNION ALL
    SELECT 'content_genre', (SELECT count(*) FROM stored_content_genre), count(*)
    FROM (SELECT tconst, genre FROM genres EXCEPT SELECT tconst, genre FROM {{contents_by_genre}})
    UNION ALL
    SELECT 'person_profession', (SELECT count(*) FROM stored_person_profession), count(*)
    FROM (SELECT nconst, profession FROM declared
          EXCEPT SELECT nconst, profession.name FROM stored_person_profession
                 JOIN stored_persons USING (person_id)
                 JOIN stored_professions profession USING (profession_id))
    UNION ALL
    SELECT 'person_content', (SELECT count(*) FROM stored_person_content), count(*)
    FROM (SELECT nconst, tconst FROM usable
          EXCEPT SELECT nconst, tconst FROM stored_person_content
                 JOIN stored_persons USING (person_id) JOIN stored_contents USING (content_id))
    UNION ALL
    SELECT 'titles', (SELECT count(*) FROM stored_titles), count(*) FROM {{insert_absent_titles}})
SELECT *, rows_before + rows_inserted AS rows_after FROM counts
