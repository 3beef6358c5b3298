WITH records AS (
    SELECT file_name, cells,
           [try_cast(regexp_extract(cell, '^([0-9]{1,9})(\.0)?$', 1) AS INTEGER)
            FOR cell IN cells] AS numbers
    FROM {{csv_records}})
SELECT file_name, numbers[1] AS ordering_x, cells[2] AS title, cells[3] AS region,
       cells[4] AS language, cells[5] AS types, cells[6] AS attributes,
       coalesce(numbers[7] = 1, false) AS is_original_title, cells[8] AS tconst,
       cells[9] AS title_type, cells[10] AS primary_title, cells[11] AS original_title,
       numbers[12] AS runtime_minutes, cells[13] AS genres,
       try_cast(regexp_extract(cells[14], '^[0-9]{1,9}(\.[0-9]+)?$') AS DOUBLE) AS avg_rating,
       numbers[15]::BIGINT AS num_votes, cells[16] AS directors, cells[17] AS writers,
       numbers[18] AS ordering_y, cells[19] AS nconst, cells[20] AS category, cells[21] AS job,
       cells[22] AS characters, cells[23] AS primary_name, numbers[24] AS birth_year,
       numbers[25] AS death_year, cells[26] AS primary_professions, cells[27] AS known_for_titles
FROM records
