-- Plays grouped at every gap of 30 minutes or more.
WITH spans AS (
  SELECT *, started_at + to_seconds(watch_seconds) AS ended_at FROM usable_plays
), marked AS (
  SELECT *, started_at >= INTERVAL 30 MINUTE + max(ended_at) OVER (
    PARTITION BY user_id, season_id ORDER BY started_at, play_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
  ) AS opens
  FROM spans
)
SELECT user_id, season_id, min(started_at) AS session_start, max(ended_at) AS session_end, count(*) AS play_count,
  count(DISTINCT episode_id) AS episode_count, sum(watch_seconds)::BIGINT AS total_seconds
FROM (
  SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id, season_id ORDER BY started_at) AS sitting FROM marked
)
GROUP BY user_id, season_id, sitting
