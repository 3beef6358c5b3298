SELECT line_no, ordering_x, title, region, language, types, attributes, is_original_title, tconst,
       title_type, primary_title, original_title, runtime_minutes, genres, avg_rating, num_votes,
       directors, writers, ordering_y, nconst, category, job, characters, primary_name, birth_year,
       death_year, primary_professions, known_for_titles
FROM {{typed_feed}}
WHERE tconst LIKE 'tt%'
