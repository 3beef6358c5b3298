SELECT tconst, primary_title, average_rating,
       ARRAY(SELECT genre FROM {{contents_by_genre}}
             WHERE content_id = document.content_id ORDER BY genre) AS genres,
       ARRAY(SELECT DISTINCT name FROM stored_titles
             WHERE content_id = document.content_id ORDER BY name) AS alternative_names,
       ARRAY(SELECT nconst FROM {{named_credits}}
             WHERE content_id = document.content_id AND role = 'director'
             ORDER BY nconst) AS directors,
       (SELECT count(*) FROM stored_person_content JOIN stored_persons USING (person_id)
        WHERE content_id = document.content_id) AS crew_size
FROM stored_contents document
