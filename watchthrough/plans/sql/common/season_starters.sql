-- Users whose plays engage with a season, with their depth and their times.
SELECT season_id, user_id, listed, count(*) FILTER (seconds >= 120) AS depth,
  (epoch_us(max(first_start)) - epoch_us(min(first_start))) / 3600e6 AS hours, max(last_start) AS last_play
FROM (
  SELECT season_id, user_id, listed, episode_id, sum(watch_seconds) AS seconds,
    min(started_at) AS first_start, max(started_at) AS last_start
  FROM usable_plays
  GROUP BY ALL
)
GROUP BY ALL
HAVING depth > 0
