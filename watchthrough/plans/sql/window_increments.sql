-- What each window adds to the highest earlier readings.
WITH readings AS (
  SELECT season, viewer, episode_number, days_since_premiere, max(greatest(minutes, 0)) AS reading
  FROM recent_rows
  WHERE days_since_premiere IS NOT NULL
  GROUP BY ALL
), compared AS (
  SELECT *,
    ifnull(max(reading) OVER (
      PARTITION BY season, viewer, episode_number ORDER BY days_since_premiere
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0) AS highest_before,
    min(days_since_premiere) FILTER (reading >= 2) OVER (PARTITION BY season, viewer) AS started_days
  FROM readings
)
SELECT season.*, days_since_premiere, sum(if(reading > highest_before, reading - highest_before, 0)) AS added_minutes,
  count(DISTINCT viewer) FILTER (reading > highest_before) AS active_viewers,
  count(DISTINCT viewer) FILTER (days_since_premiere = started_days) AS new_starters
FROM compared
GROUP BY ALL
