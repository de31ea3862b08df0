-- The first play, in order of receipt, whose running total reaches each goal.
SELECT user_id, episode_id, milestone, play_id, received_at AS reached_at, total_seconds
FROM (
  SELECT *,
    sum(watch_seconds) OVER (PARTITION BY user_id, episode_id ORDER BY received_at, play_id)::BIGINT AS total_seconds
  FROM usable_plays
), unnest(['engaged', 'finished']) m(milestone)
WHERE total_seconds >= if(milestone = 'engaged', 120, 45 * runtime)
QUALIFY total_seconds = min(total_seconds) OVER (PARTITION BY user_id, episode_id, milestone)
