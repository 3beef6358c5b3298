SELECT * FROM {{normalise_titles}} offered
WHERE NOT EXISTS (
    SELECT 1 FROM stored_titles title JOIN stored_contents content USING (content_id)
    WHERE content.tconst = offered.tconst AND title.name = offered.name
      AND coalesce(title.type, 'None') = coalesce(offered.type, 'None')
      AND coalesce(title.region, 'None') = coalesce(offered.region, 'None')
      AND coalesce(title.language, 'None') = coalesce(offered.language, 'None'))
