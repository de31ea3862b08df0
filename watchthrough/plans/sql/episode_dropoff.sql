-- Users who reach and who stop at each episode in the season's latest window.
WITH latest AS (
  SELECT * FROM engaged_rows QUALIFY days_since_premiere = max(days_since_premiere) OVER (PARTITION BY season)
), rates AS (
  SELECT e.season, episode, days_since_premiere, count(*) FILTER (stop >= episode) AS reached,
    count(*) FILTER (stop = episode) AS stopped, stopped / reached AS stop_rate, episode = max(stop) AS is_highest
  FROM (SELECT DISTINCT season, episode, days_since_premiere FROM latest) e
  JOIN (SELECT season, user_id, max(episode) AS stop FROM latest GROUP BY ALL) u
    ON e.season IS NOT DISTINCT FROM u.season
  GROUP BY 1, 2, 3
)
SELECT season.*, episode, days_since_premiere, reached, stopped, stop_rate,
  NOT is_highest AND row_number() OVER (PARTITION BY season, is_highest ORDER BY stop_rate DESC, episode) = 1
    AS is_worst
FROM rates
