-- Complete plays of known episodes, each once.
SELECT DISTINCT p.*, season_id, episode, runtime, listed, greatest(start_offset_seconds, 0)::BIGINT AS from_second
FROM plays p JOIN listed_episodes USING (episode_id)
WHERE user_id IS NOT NULL AND started_at IS NOT NULL AND watch_seconds > 0
