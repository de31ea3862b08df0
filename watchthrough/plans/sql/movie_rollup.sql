-- The rollup rows of movies, the only ones with an adjusted total of 0.
SELECT * FROM completion_rollup WHERE episodes_total_adjusted = 0
