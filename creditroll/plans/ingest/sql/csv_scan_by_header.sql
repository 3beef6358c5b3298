SELECT file_name,
       cells[list_position(header, 'ordering_x')] AS ordering_x,
       cells[list_position(header, 'title')] AS title,
       cells[list_position(header, 'region')] AS region,
       cells[list_position(header, 'language')] AS language,
       cells[list_position(header, 'types')] AS types,
       cells[list_position(header, 'attributes')] AS attributes,
       cells[list_position(header, 'isOriginalTitle')] AS is_original_title,
       cells[list_position(header, 'tconst')] AS tconst,
       cells[list_position(header, 'titleType')] AS title_type,
       cells[list_position(header, 'primaryTitle')] AS primary_title,
       cells[list_position(header, 'originalTitle')] AS original_title,
       cells[list_position(header, 'runtimeMinutes')] AS runtime_minutes,
       cells[list_position(header, 'genres')] AS genres,
       cells[list_position(header, 'averageRating')] AS avg_rating,
       cells[list_position(header, 'numVotes')] AS num_votes,
       cells[list_position(header, 'directors')] AS directors,
       cells[list_position(header, 'writers')] AS writers,
       cells[list_position(header, 'ordering_y')] AS ordering_y,
       cells[list_position(header, 'nconst')] AS nconst,
       cells[list_position(header, 'category')] AS category,
       cells[list_position(header, 'job')] AS job,
       cells[list_position(header, 'characters')] AS characters,
       cells[list_position(header, 'primaryName')] AS primary_name,
       cells[list_position(header, 'birthYear')] AS birth_year,
       cells[list_position(header, 'deathYear')] AS death_year,
       cells[list_position(header, 'primaryProfession')] AS primary_professions,
       cells[list_position(header, 'knownForTitles')] AS known_for_titles
FROM {{csv_records}}
