SELECT line_no,
       string_split(types, ',') AS types,
       string_split(attributes, ',') AS attributes,
       string_split(genres, ',') AS genres,
       string_split(directors, ',') AS directors,
       string_split(writers, ',') AS writers,
       string_split(regexp_replace(characters, '[\[\]"]', '', 'g'), ',') AS characters,
       string_split(primary_professions, ',') AS primary_professions,
       string_split(known_for_titles, ',') AS known_for_titles
FROM {{feed_cells}}
