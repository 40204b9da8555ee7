-- Every captured response, unchanged.
SELECT * FROM captures
