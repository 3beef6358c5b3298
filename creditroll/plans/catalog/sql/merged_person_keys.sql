-- Everyone who is stored or in a usable feed row, with the id that they already have.
SELECT nconst, person_id AS stored_id
FROM stored_persons FULL JOIN {{normalise_persons}} USING (nconst)
