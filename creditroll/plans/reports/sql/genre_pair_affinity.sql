WITH links AS (
    SELECT *, count(*) OVER (PARTITION BY genre) AS contents,
           count(DISTINCT content_id) OVER () AS all_contents
    FROM {{contents_by_genre}})
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS shared_contents,
       a.contents AS contents_a, b.contents AS contents_b,
       count(*) * a.all_contents / (a.contents * b.contents) AS lift,
       avg(a.average_rating) AS avg_rating
FROM links a JOIN links b ON a.content_id = b.content_id AND a.genre < b.genre
GROUP BY a.genre, b.genre, a.contents, b.contents, a.all_contents
