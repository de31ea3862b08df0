-- The positions of series and movies.
SELECT * FROM series_thresholds UNION ALL SELECT * FROM movie_thresholds
