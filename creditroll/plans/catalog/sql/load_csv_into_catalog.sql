WITH records AS (
    SELECT row_number() OVER (ORDER BY file_name, line_id) AS place,
           cells[list_position(header, 'tconst')] AS tconst,
           cells[list_position(header, 'title')] AS title,
           cells[list_position(header, 'types')] AS types,
           cells[list_position(header, 'region')] AS region,
           cells[list_position(header, 'language')] AS language,
           cells[list_position(header, 'titleType')] AS title_type,
           cells[list_position(header, 'primaryTitle')] AS primary_title,
           string_split(cells[list_position(header, 'genres')], ',') AS genres,
           cells[list_position(header, 'nconst')] AS nconst,
           cells[list_position(header, 'category')] AS category,
           cells[list_position(header, 'primaryName')] AS primary_name,
           string_split(cells[list_position(header, 'primaryProfession')], ',') AS professions
    FROM {{csv_records}}),
usable AS (
    SELECT * FROM records
    WHERE tconst LIKE 'tt%' AND title IS NOT NULL AND title_type IS NOT NULL
      AND primary_title IS NOT NULL AND nconst IS NOT NULL AND primary_name IS NOT NULL
      AND category IS NOT NULL),
offered (table_name, row_key, value, place) AS (
    SELECT 'contents', [tconst], primary_title, place FROM usable
    UNION ALL SELECT 'persons', [nconst], primary_name, place FROM usable
    UNION ALL SELECT 'person_content', [tconst, nconst], category, place FROM usable
    UNION ALL SELECT 'genres', [unnest(genres)], NULL, place FROM usable
    UNION ALL SELECT 'professions', [unnest(professions)], NULL, place FROM usable
    UNION ALL SELECT 'professions', [category], NULL, place FROM usable
    UNION ALL SELECT 'content_genre', [tconst, unnest(genres)], NULL, place FROM usable
    UNION ALL SELECT 'person_profession', [nconst, unnest(professions)], NULL, place FROM usable
    UNION ALL SELECT 'titles', [tconst, title, coalesce(types, 'None'), coalesce(region, 'None'),
                                coalesce(language, 'None')], NULL, place FROM usable),
stored (table_name, row_key) AS (
    SELECT 'contents', [tconst] FROM stored_contents
    UNION ALL SELECT 'persons', [nconst] FROM stored_persons
    UNION ALL SELECT 'genres', [name] FROM stored_genres
    UNION ALL SELECT 'professions', [name] FROM stored_professions
    UNION ALL SELECT 'content_genre', [tconst, genre] FROM {{contents_by_genre}}
    UNION ALL SELECT 'person_content', [tconst, nconst] FROM stored_person_content
              JOIN stored_persons USING (person_id) JOIN stored_contents USING (content_id)
    UNION ALL SELECT 'person_profession', [nconst, profession.name] FROM stored_person_profession
              JOIN stored_persons USING (person_id)
              JOIN stored_professions profession USING (profession_id)
    UNION ALL SELECT 'titles', [tconst, name, coalesce(title.type, 'None'),
                                coalesce(region, 'None'), coalesce(language, 'None')]
              FROM stored_titles title JOIN stored_contents USING (content_id))
SELECT table_name, row_key, arg_max(value, place) AS value
FROM offered ANTI JOIN stored USING (table_name, row_key)
GROUP BY ALL
