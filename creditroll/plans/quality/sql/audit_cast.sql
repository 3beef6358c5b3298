SELECT column_name, raw_value, count(*) AS feed_rows, min(line_no) AS first_line_no
FROM {{feed_cells}}
UNPIVOT (raw_value FOR column_name IN (ordering_x, ordering_y, is_original_title, runtime_minutes,
                                       num_votes, birth_year, death_year, avg_rating))
WHERE NOT if(column_name = 'avg_rating', regexp_full_match(raw_value, '[0-9]{1,9}(\.[0-9]+)?'),
             regexp_full_match(raw_value, '[0-9]{1,9}(\.0)?'))
GROUP BY ALL
