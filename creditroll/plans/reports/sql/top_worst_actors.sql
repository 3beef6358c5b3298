SELECT (row_number() OVER (ORDER BY round(avg_rating, 6) NULLS LAST, nconst))::INTEGER AS rank, *
FROM (SELECT nconst, name, avg(average_rating) AS avg_rating FROM {{named_credits}}
      WHERE role IN ('actor', 'actress') GROUP BY person_id, nconst, name)
QUALIFY rank <= 10
