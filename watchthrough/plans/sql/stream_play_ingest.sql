-- The status of each distinct play.
SELECT DISTINCT play_id,
  CASE
    WHEN user_id IS NULL OR started_at IS NULL OR ifnull(watch_seconds, 0) <= 0 THEN 'incomplete'
    WHEN season_id IS NULL THEN 'unknown_episode'
    WHEN started_at > received_at THEN 'clock_ahead'
    WHEN received_at > started_at + INTERVAL 24 HOUR THEN 'late'
    ELSE 'on_time'
  END AS status,
  started_at::DATE AS play_date, season_id
FROM plays LEFT JOIN episodes USING (episode_id)
