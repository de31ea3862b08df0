-- Usable plays with the seconds that their user had spent on the episode by the end of each.
SELECT *, sum(watch_seconds) OVER (PARTITION BY user_id, episode_id ORDER BY started_at) AS seconds_so_far
FROM usable_plays
