SELECT characters, string_split(regexp_replace(characters, '[\[\]"]', '', 'g'), ',') AS stripped,
       string_split(characters[3:-3], '","') AS sliced, feed_rows
FROM (SELECT characters, count(*) AS feed_rows FROM {{feed_cells}} GROUP BY characters)
WHERE stripped <> sliced
