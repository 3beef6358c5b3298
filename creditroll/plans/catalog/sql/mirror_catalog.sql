-- A first run, into an empty target, inserts every key that is not orphaned.
SELECT table_name, rows_after AS rows_inserted FROM {{prune_orphaned_links}}
WHERE table_name IN ('contents', 'genres', 'persons', 'professions')
UNION ALL
SELECT 'titles', count(DISTINCT [tconst, name, coalesce(title.type, 'None'),
                                 coalesce(region, 'None'), coalesce(language, 'None')])
FROM stored_titles title JOIN stored_contents USING (content_id)
UNION ALL
SELECT 'content_genre', count(DISTINCT [tconst, genre]) FROM {{contents_by_genre}}
UNION ALL
SELECT 'person_content', count(DISTINCT [tconst, nconst]) FROM {{named_credits}}
UNION ALL
SELECT 'person_profession', count(DISTINCT [person_id, profession_id])
FROM stored_person_profession
JOIN stored_persons USING (person_id) JOIN stored_professions USING (profession_id)
