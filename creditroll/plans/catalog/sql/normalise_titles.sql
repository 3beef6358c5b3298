SELECT line_no, tconst, title AS name, types AS type, region, language, attributes,
       is_original_title
FROM {{usable_rows}}
QUALIFY line_no = min(line_no) OVER (PARTITION BY tconst, title, coalesce(types, 'None'),
                                     coalesce(region, 'None'), coalesce(language, 'None'))
