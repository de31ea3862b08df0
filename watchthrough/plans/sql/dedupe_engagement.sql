-- The most minutes at each grain, and how many rows and values it had.
SELECT season.*, days_since_premiere, viewer.*, episode_number, max(minutes) AS episode_watch_minutes,
  count(*) AS source_rows, count(DISTINCT minutes) AS distinct_minutes
FROM parsed_rows
GROUP BY ALL
