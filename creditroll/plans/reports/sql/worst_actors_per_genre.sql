SELECT genre,
       (row_number() OVER (PARTITION BY genre
                           ORDER BY round(avg_rating, 6), nconst))::INTEGER AS rank,
       nconst, name, rated_contents, avg_rating
FROM (SELECT genre, nconst, name, count(*) AS rated_contents,
             avg(credit.average_rating) AS avg_rating
      FROM {{named_credits}} credit JOIN {{contents_by_genre}} USING (content_id)
      WHERE role IN ('actor', 'actress') AND credit.average_rating IS NOT NULL
      GROUP BY genre, person_id, nconst, name)
WHERE rated_contents >= 3
QUALIFY rank <= 10
