SELECT tconst, title_type AS type, primary_title, original_title, runtime_minutes,
       avg_rating AS average_rating, coalesce(num_votes, 0) AS num_votes
FROM {{usable_rows}}
QUALIFY line_no = max(line_no) OVER (PARTITION BY tconst)
