-- Plays, users and minutes per season and clock hour.
SELECT season_id, date_trunc('hour', started_at) AS hour_start, count(*) AS play_count,
  count(DISTINCT user_id) AS users,
  sum(watch_seconds) / 60 AS watch_minutes
FROM usable_plays
GROUP BY ALL
