-- Each stored content once for each of its stored genres.
SELECT genre.name AS genre, content.*
FROM stored_content_genre
JOIN stored_contents content USING (content_id)
JOIN stored_genres genre USING (genre_id)
