-- The feed with numbers and flags converted; unreadable numbers are null.
SELECT * EXCLUDE (ordering_x, ordering_y, runtime_minutes, birth_year, death_year, num_votes,
                  avg_rating, is_original_title),
       try_cast(regexp_extract(COLUMNS('^ordering_|_minutes$|_year$'), '^([0-9]{1,9})(\.0)?$', 1)
                AS INTEGER),
       try_cast(regexp_extract(num_votes, '^([0-9]{1,9})(\.0)?$', 1) AS BIGINT) AS num_votes,
       try_cast(regexp_extract(avg_rating, '^[0-9]{1,9}(\.[0-9]+)?$') AS DOUBLE) AS avg_rating,
       coalesce(regexp_full_match(is_original_title, '0{0,8}1(\.0)?'), false) AS is_original_title
FROM {{feed_cells}}
