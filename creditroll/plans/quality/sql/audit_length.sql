SELECT line_no, column_name,
       if(column_name IN ('genres', 'primary_professions'),
          list_max([length(token) FOR token IN string_split(cell, ',')]),
          length(cell))::INTEGER AS actual_length,
       if(column_name IN ('region', 'language'), 10, 128) AS max_length
FROM catalog_feed
UNPIVOT (cell FOR column_name IN (region, language, tconst, title_type, types, nconst, primary_name,
                                  category, genres, primary_professions))
WHERE actual_length > max_length
